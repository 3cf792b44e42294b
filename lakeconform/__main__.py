from lakeconform.cli import main

raise SystemExit(main())
