"""DuckDB SQL for the corpus job outputs that do not depend on a model."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), pointed AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT * EXCLUDE (first), if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM pointed
"""

UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE checksums(doc_id, step, state) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    -- One bit of the CRC-32 of the id's digits.
    SELECT doc_id, step + 1,
        xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> step % 8) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(state, step), 4294967295) % 10 = 0 AS held_out FROM checksums GROUP BY ALL
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(folded, '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM (
        SELECT *, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents JOIN folds USING (doc_id)
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def _build_span_report_sql(rules: dict[str, tuple[str, str]], order: str) -> str:
    """Build SQL for span counts and a digest, filtering each kind's regex matches on ``found`` and ``digits``."""
    matches_sql = " UNION ALL ".join(f"""
        SELECT doc_id, '{kind}' AS kind, {rank} AS rank, stop - length(found) AS start, stop
        FROM (
            SELECT *, regexp_replace(found, '[^0-9]', '', 'g') AS digits,
                sum(length(gap) + length(found)) OVER (PARTITION BY doc_id ORDER BY place) AS stop
            FROM (
                SELECT doc_id, unnest(all_found) AS found, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place
                FROM (
                    SELECT doc_id, regexp_extract_all(text, $p${pattern}$p$) AS all_found,
                        regexp_split_to_array(text, $p${pattern}$p$) AS gaps
                    FROM documents
                )
            ) WHERE found IS NOT NULL
        ) WHERE {condition}
        """ for rank, (kind, (pattern, condition)) in enumerate(rules.items()))
    counts_sql = ", ".join(
        f"count(*) FILTER (kind = '{kind}') AS n_{kind}" for kind in rules
    )
    span_list_sql = (
        f"string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY {order})"
    )
    return f"""
        SELECT doc_id, {counts_sql}, sha256(coalesce({span_list_sql}, '')) AS base_sha256
        FROM documents LEFT JOIN ({matches_sql}) USING (doc_id) GROUP BY doc_id
    """


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_SECRETS_SQL = _build_span_report_sql(
    {
        "assign": (
            _ASSIGNMENT_PATTERN,
            f"length(regexp_extract(found, $p${_ASSIGNMENT_PATTERN}$p$, 1)) >= 6",
        ),
        "access": ("AKIA[A-Z0-9]+", "length(found) >= 20"),
        "hex": ("[0-9a-f]+", "length(found) >= 24"),
    },
    order="start, rank",
)

_LUHN_SUM_SQL = """list_sum([
    if(place % 2 = 1, digits[-place], '0246813579'[digits[-place]::INT + 1])::INT
    FOR place IN range(1, length(digits) + 1)
])"""
PATTERN_PERSONAL_DATA_SQL = _build_span_report_sql(
    {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "true"),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            "list_max(string_split(found, '.')::DOUBLE[]) <= 255",
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            f"length(digits) BETWEEN 16 AND 19 AND {_LUHN_SUM_SQL} % 10 = 0",
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
    },
    order="rank, start",
)
