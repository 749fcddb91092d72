"""Common table expressions shared by the SQL versions of the queries. They operate at the token level."""

from __future__ import annotations

HINDI_FILTER = "subset = 'hin_Deva' AND split = 'train'"
ALL_LANGUAGES_FILTER = "subset IS NOT NULL AND split = 'train'"
IS_LOG = "starts_with(file_name, 'training_') AND ends_with(file_name, '.log')"
WORDS = r"regexp_extract_all(text, '[^ \t\r\n]+')"
HASHED_WORDS = f"list_transform({WORDS}, lambda w: (4 + ('0x' || md5(w)[1:8])::BIGINT % 64010)::INT)"


def tokenized_ctes(condition: str, order: str = "doc_id") -> str:
    """Build the ``docs`` (ids and offsets) and ``tokens`` CTEs, tokenizing with the ``vocab`` table."""
    return f"""
    texts AS (SELECT DISTINCT * FROM corpus_docs WHERE text IS NOT NULL AND {condition}),
    words AS (
        SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS word_no
        FROM (SELECT doc_id, {WORDS} AS w FROM texts)),
    parts AS (
        SELECT doc_id, word_no, unnest(p) AS part, generate_subscripts(p, 1) AS part_no
        FROM (SELECT doc_id, word_no, if(piece IS NULL, regexp_extract_all(word, '(?s).'), [word]) AS p
              FROM words LEFT JOIN vocab ON piece = word)),
    bodies AS (
        SELECT doc_id, list(coalesce(token, 1) ORDER BY word_no, part_no) AS body
        FROM parts LEFT JOIN vocab ON piece = part GROUP BY doc_id),
    ended AS (SELECT texts.*, list_append(coalesce(body, []), 3) AS ids FROM texts LEFT JOIN bodies USING (doc_id)),
    docs AS (
        SELECT *, len(ids) AS n_tokens, row_number() OVER earlier - 1 AS ordinal,
               (sum(len(ids)) OVER earlier - len(ids))::BIGINT AS start,
               (sum(len(ids)) OVER whole)::BIGINT AS total, count(*) OVER whole AS total_docs
        FROM ended WINDOW earlier AS (PARTITION BY subset ORDER BY {order}), whole AS (PARTITION BY subset)),
    tokens AS (
        SELECT *, start + doc_index AS pos
        FROM (SELECT doc_id, subset, host, delivery_no, start, n_tokens, total, unnest(ids) AS token,
                     generate_subscripts(ids, 1) - 1 AS doc_index FROM docs))"""


STREAM = """
    stream AS (
        SELECT dataset_id, shard_no, token,
               row_number() OVER (PARTITION BY dataset_id ORDER BY shard_no, block_no, place) - 1 AS pos
        FROM (SELECT dataset_id, shard_no, block_no, unnest(ids) AS token, generate_subscripts(ids, 1) AS place
              FROM shard_blocks))"""

SHARDS = """
    shards AS (SELECT dataset_id, shard_no, sum(len(ids))::BIGINT AS n_tokens FROM shard_blocks GROUP BY ALL)"""

LENGTHS = """
    lengths AS (SELECT dataset_id, sum(len(ids))::BIGINT AS total FROM shard_blocks GROUP BY ALL)"""

RUNS = f"""{LENGTHS},
    runs AS (
        SELECT train_runs.*, total, sequence_length + 1::BIGINT AS w, coalesce(total, 0) // w AS m,
               dp::BIGINT * micro_batch_size AS b, b * accumulation AS g
        FROM train_runs LEFT JOIN lengths USING (dataset_id))"""

RUN_POSITIONS = f"""{RUNS},
    shuffled AS (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY md5(shuffle_key || ':' || sample_id)) - 1 AS p
        FROM (SELECT *, unnest(range(m)) AS sample_id FROM runs)),
    used AS (SELECT * FROM shuffled WHERE p < least(m, g::HUGEINT * train_steps) // b * b)"""

STAGES = f"""{RUNS},
    newest AS (
        SELECT run_id, stage, step AS saved_step, consumed_samples AS c FROM stage_progress
        QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY step DESC, saved_at DESC, record_id DESC) = 1),
    ranged AS (
        SELECT s.*, runs.* EXCLUDE (run_id, shuffle_key),
               least(train_steps, lead(start_step) OVER (PARTITION BY run_id ORDER BY start_step, stage_no) - 1)
                   AS last_step,
               count(DISTINCT stage) OVER (PARTITION BY run_id) < count(*) OVER (PARTITION BY run_id) AS repeats
        FROM run_stages s JOIN runs USING (run_id)),
    stages AS (
        SELECT *, greatest(0, last_step - start_step + 1) AS n_steps,
               least(n_steps, greatest(0, last_step - greatest(saved_step, 0))) AS r
        FROM ranged LEFT JOIN newest USING (run_id, stage))"""

STAGE_POSITIONS = f"""{STAGES},
    shuffled AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, stage_no
                                     ORDER BY md5(shuffle_key || ':' || sample_id)) - 1 AS p
        FROM (SELECT *, unnest(range(m)) AS sample_id FROM stages))"""


def samples(width: int) -> str:
    """Build the ``samples`` CTE: each dataset's samples of ``width`` tokens and their positions for shuffle key 42."""
    return f"""{STREAM},
    samples AS (
        SELECT dataset_id, pos // {width} AS sample_id, list(token::BIGINT ORDER BY pos) AS ids,
               min(shard_no) AS first_shard, max(shard_no) AS last_shard,
               row_number() OVER (PARTITION BY dataset_id ORDER BY md5('42:' || sample_id)) - 1 AS position,
               count(*) OVER (PARTITION BY dataset_id) AS m
        FROM stream GROUP BY 1, 2 HAVING count(*) = {width})"""


SHARD_FILES = r"""
    shard_files AS (
        SELECT dataset_id, path, size_bytes,
               regexp_extract(path[length(folder) + 1:], '^/hindi_shard_([0-9]{1,18})\.npy$', 1) AS digits,
               TRY_CAST(digits AS BIGINT) AS shard_no
        FROM datasets JOIN stored_files ON starts_with(path, folder || '/')
        WHERE NOT is_dir AND digits <> '')"""

CHECKPOINT_ENTRIES = """
    entries AS (
        SELECT run_id, split_part(path[length(checkpoints_path) + 2:], '/', 1) AS entry,
               count(*) FILTER (NOT is_dir) AS n_files,
               coalesce(sum(size_bytes) FILTER (NOT is_dir), 0)::BIGINT AS total_bytes,
               max(modified_at) FILTER (NOT is_dir) AS last_modified
        FROM train_runs JOIN stored_files ON starts_with(path, checkpoints_path || '/')
        WHERE NOT starts_with(entry, '.') GROUP BY 1, 2)"""

LOG_TAILS = f"""
    log AS (SELECT DISTINCT * FROM log_lines WHERE {IS_LOG}),
    tails AS (
        SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY line_no DESC) <= 30)"""

STEP_LINES = rf"""
    matched AS (
        SELECT DISTINCT run_id, file_name, line_no, regexp_extract(
            line,
            '^(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d) INFO rank=0 step=(\d{{1,9}}) loss=(\d+\.\d+|nan) '
            || 'tokens_per_sec=(\d{{1,9}})$',
            ['time', 'step', 'loss', 'speed']) AS f
        FROM log_lines WHERE {IS_LOG}),
    steps AS (
        SELECT run_id, file_name, line_no, try_strptime(f.time, '%Y-%m-%d %H:%M:%S') AS logged_at,
               TRY_CAST(f.step AS BIGINT) AS step, TRY_CAST(nullif(f.loss, 'nan') AS DOUBLE) AS loss,
               TRY_CAST(f.speed AS BIGINT) AS tokens_per_sec
        FROM matched WHERE logged_at IS NOT NULL)"""

LOSSES = rf"""
    reported AS (
        SELECT *, regexp_extract(line, ' step=(\d{{1,9}}) loss=(\d+\.\d+) ', ['step', 'loss']) AS f
        FROM log_lines WHERE {IS_LOG}),
    losses AS (
        SELECT run_id, TRY_CAST(f.step AS BIGINT) AS step, TRY_CAST(f.loss AS DOUBLE) AS loss
        FROM reported WHERE f.step <> ''
        QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY file_name DESC, line_no DESC) = 1)"""


def json_object(column: str) -> str:
    """Build an expression that returns ``column`` if it contains a JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({column}) THEN if(json_type({column}) = 'OBJECT', {column}, NULL) END"


def json_member(name: str, sql_type: str) -> str:
    """Extract a string (for ``VARCHAR``) or integer field from JSON object ``j``; null on type mismatch or overflow."""
    json_types = "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT'"
    return f"if(json_type(j, '$.{name}') IN ({json_types}), TRY_CAST((j ->> '$.{name}') AS {sql_type}), NULL)"
