import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakeconform.llm.jobs import read_table
from lakeconform.sources.files import Folder
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    collect_by_id,
    mutate_text,
    prose,
    collect_records,
)
from tests.llm.test_packing import tokenizer_file
from tests.support import Crash, calls_to, values

# Fake credential used only for testing.
LEAKED_SECRET = "token=0123456789abcdef0123456789abcdef"
BENCHMARK_ITEM = prose(500, 30)
CLEAN_DOC_IDS = list(range(60))
COPY, NEAR_COPY, QUOTING, LEAKING, NULL_TEXT, EMPTY_TEXT = range(200, 206)


def write_tables(data_dir, empty=False):
    docs = [(i, prose(i, 150)) for i in CLEAN_DOC_IDS] + [
        (i, "buy!! " * i) for i in range(100, 130)
    ]
    docs += [
        (COPY, docs[1][1]),
        (NEAR_COPY, mutate_text(docs[2][1], 1, 0)),
        (QUOTING, f"{prose(300, 100)} {BENCHMARK_ITEM}"),
        (LEAKING, f"{prose(301, 150)} {LEAKED_SECRET} end"),
        (NULL_TEXT, None),
        (EMPTY_TEXT, ""),
        (None, prose(302, 150)),
        docs[3],
    ]
    default_fields = {"lang": "xa", "source": "web", "n_chars": -1} | dict.fromkeys(
        CLASHING_COLUMNS, "extra"
    )
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} | default_fields for doc_id, text in docs
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id not in range(100, 130))}
            for doc_id, _ in docs
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records).slice(0, 0 if empty else None),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    docs_df = source_df = read_table(spark, data_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == source_df.dtypes
        ids_by_stage[name] = values(docs_df, "doc_id")
    retained_ids = [LEAKING, NULL_TEXT, EMPTY_TEXT]
    assert ids_by_stage == {
        "quality": [
            *sorted([*CLEAN_DOC_IDS, 3]),
            COPY,
            NEAR_COPY,
            QUOTING,
            *retained_ids,
        ],
        "near_duplicates": [*CLEAN_DOC_IDS, QUOTING, *retained_ids],
        "decontamination": [*CLEAN_DOC_IDS, *retained_ids],
        "secrets": [*CLEAN_DOC_IDS, *retained_ids],
    }
    before = collect_by_id(source_df)
    after = collect_by_id(docs_df)
    masked = before[LEAKING]["text"].replace(LEAKED_SECRET, corpus_pipeline.SECRET_MASK)
    assert after.pop(LEAKING) == before[LEAKING] | {
        "text": masked,
        "n_chars": len(masked),
    }
    assert all(row == before[doc_id] for doc_id, row in after.items())


@pytest.mark.parametrize("empty", [False, True])
def test_full_run_packs_exactly_the_retained_documents(spark, tmp_path, empty):
    chunks = collect_records(
        corpus_pipeline.run(spark, write_tables(tmp_path, empty)).orderBy(
            "doc_id", "start"
        )
    )
    assert {chunk["doc_id"] for chunk in chunks} == (
        set() if empty else {*CLEAN_DOC_IDS, LEAKING, NULL_TEXT, EMPTY_TEXT}
    )
    token_ids = np.frombuffer(b"".join(chunk["token_ids"] for chunk in chunks), "<u4")
    assert not any(
        map(
            str.isdigit,
            Tokenizer.from_file(tokenizer_file()).decode(token_ids.tolist()),
        )
    )


def test_resumed_run_recomputes_only_incomplete_or_stale_stages(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path)
    output_dir = str(tmp_path / "out")
    executed_stages = []

    def make_filter_stage(limit):
        def stage(spark, docs_df, sf_dir):
            executed_stages.append(limit)
            return docs_df.filter(f"doc_id < {limit}")

        return f"below_{limit}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_filter_stage, (9, 5, 2))])
    with calls_to(Folder, "mark", crash_at=2), pytest.raises(Crash):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    for _ in range(2):
        assert values(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir), "doc_id"
        ) == [0, 1]
        assert executed_stages == [9, 5, 5, 2]

    assert (
        values(
            corpus_pipeline.run_with_checkpoints(
                spark, write_tables(tmp_path, empty=True), output_dir
            ),
            "doc_id",
        )
        == []
    )
    assert executed_stages[4:] == [9, 5, 2]
