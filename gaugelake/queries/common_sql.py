"""Common table expressions (CTEs) shared by the DuckDB queries."""


def bookmark_sql(job_name: str = "station_missing_metrics") -> str:
    """Build a scalar subquery that returns the job's bookmark."""
    return f"(SELECT coalesce(max(last_processed_ingestion_ts), 0) FROM job_watermarks WHERE job_name = '{job_name}')"


def validated_sql(source: str, lenient: bool = False) -> str:
    """Build CTEs that parse and validate ``payload`` in ``source``: ``validated`` (all rows) and ``valid`` (no errors).

    DuckDB parses numbers with a fraction or exponent as doubles, so those are only accurate to 15 digits.
    """
    return rf"""
    objects AS (
        SELECT DISTINCT payload FROM {source} WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
    ),
    members AS (
        SELECT payload,
            arg_max(m.value, m.id) FILTER (m.key = 'station') AS station,
            arg_max(m.value, m.id) FILTER (m.key = 'datatype') AS kind,
            arg_max(m.value, m.id) FILTER (m.key = 'value') AS amount,
            arg_max(m.value, m.id) FILTER (m.key = 'date') AS instant,
            arg_max(m.value, m.id) FILTER (m.key = 'attributes') AS flags
        FROM objects LEFT JOIN json_each(payload) AS m ON true
        GROUP BY payload
    ),
    pieces AS (
        SELECT *, amount ->> '$' AS amount_text, regexp_extract(
            instant ->> '$',
            '^(\d{{4}}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS t,
        CASE WHEN json_type(flags) = 'VARCHAR' THEN flags ->> '$'
            WHEN {lenient} AND json_type(flags) = 'ARRAY' AND list_distinct(json_type(flags, '$[*]')) = ['VARCHAR']
                THEN array_to_string(flags ->> '$[*]', ',')
        END AS flag_text
        FROM members
    ),
    converted AS (
        SELECT payload AS source_record,
            CASE WHEN json_type(station) = 'VARCHAR' THEN station ->> '$' END AS station_id,
            CASE WHEN json_type(kind) = 'VARCHAR' THEN kind ->> '$' END AS datatype,
            CASE
                WHEN json_type(amount) = 'BOOLEAN' THEN (amount_text = 'true')::BIGINT
                WHEN {lenient} AND amount_text = 'trace' THEN 0
                WHEN regexp_full_match(amount_text, '[+-]?[0-9]+') THEN try_cast(amount_text AS BIGINT)
                WHEN json_type(amount) = 'DOUBLE' AND try_cast(amount_text AS DOUBLE) % 1 = 0
                    THEN try_cast(try_cast(amount_text AS DOUBLE) AS BIGINT)
            END AS value,
            CASE WHEN t.day >= '0001' THEN
                epoch_ms(try_cast(t.day AS DATE)) + rpad(t.fraction, 3, '0')::BIGINT
                + 1000 * (3600 * ('0' || t.h)::BIGINT + 60 * ('0' || t.m)::BIGINT + ('0' || t.s)::BIGINT)
                - 60000 * (t.sign || '1')::BIGINT * (60 * ('0' || t.zone_h)::BIGINT + ('0' || t.zone_m)::BIGINT)
            END AS event_time_ms,
            CASE
                WHEN flag_text IS NOT NULL THEN list_filter(
                    [regexp_replace(flag, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
                        FOR flag IN string_split(flag_text, ',')],
                    lambda flag: flag <> '')
                WHEN flags IS NULL OR flags::VARCHAR IN ('null', 'false', '0', '0.0', '[]', '{{}}') THEN []
            END AS attributes
        FROM pieces
    ),
    validated AS (
        SELECT s.*, c.*, CASE WHEN c.source_record IS NULL THEN ['record'] ELSE list_filter([
            CASE WHEN coalesce(c.station_id, '') = '' THEN 'station' END,
            CASE WHEN coalesce(c.datatype, '') = '' THEN 'datatype' END,
            CASE WHEN c.value IS NULL THEN 'value' END,
            CASE WHEN c.event_time_ms IS NULL THEN 'date' END,
            CASE WHEN c.attributes IS NULL THEN 'attributes' END
        ], lambda rule: rule IS NOT NULL) END AS errors
        FROM {source} s LEFT JOIN converted c ON s.payload = c.source_record
    ),
    valid AS (SELECT * FROM validated WHERE len(errors) = 0)
    """


def merged_metrics_sql(new_rows: str, run_ms: int) -> str:
    """Build a query that merges the counts from the ``new_rows`` relation into the stored metrics."""
    return f"""
    SELECT station_id,
        if(n IS NULL, total_observations, coalesce(total_observations, 0) + n) AS total_observations,
        if(n IS NULL, missing_observations, coalesce(missing_observations, 0) + k) AS missing_observations,
        CASE WHEN n IS NULL THEN missing_percentage WHEN coalesce(m.total_observations, 0) + n = 0 THEN 0
            ELSE 100 * (coalesce(m.missing_observations, 0) + k) / (coalesce(m.total_observations, 0) + n)
        END AS missing_percentage,
        if(n IS NULL, last_updated_ts, {run_ms}) AS last_updated_ts
    FROM station_missing_metrics m FULL JOIN (
        SELECT station_id, count(*) AS n, {MISSING_COUNT_EXPR} AS k FROM {new_rows} WHERE station_id IS NOT NULL GROUP BY 1
    ) USING (station_id)
    """


MISSING_COUNT_EXPR = "count(*) FILTER (value = 99999)"
METRIC_AGGREGATES = f"""
    count(*) AS total_observations, {MISSING_COUNT_EXPR} AS missing_observations, 100 * {MISSING_COUNT_EXPR} / count(*) AS missing_percentage
"""
EVENT_DAY = "epoch_ms(event_time_ms)::DATE"
EVENT_MONTH = "date_trunc('month', epoch_ms(event_time_ms))::DATE"
RAW_COLUMNS = "station_id, datatype, value, event_time_ms, attributes, source_record, ingestion_ts"

VALIDATED_RECORDS_CTE = validated_sql("source_records")

KEYED_ROWS_CTE = """
    keyed AS (
        SELECT * FROM precipitation_raw
        WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL
    )
"""
CURRENT_READINGS_CTE = f"""
    {KEYED_ROWS_CTE},
    readings AS (
        SELECT *, count(*) OVER (PARTITION BY station_id, datatype, event_time_ms) AS copies FROM keyed
        QUALIFY row_number() OVER (
            PARTITION BY station_id, datatype, event_time_ms
            ORDER BY ingestion_ts DESC, value DESC, source_record DESC, attributes DESC
        ) = 1
    )
"""


def readable_calls_sql(calls: str) -> str:
    """Build the ``readable`` CTE: the distinct rows of ``calls`` with status 200 and a JSON object body."""
    return f"""
    readable AS (
        SELECT DISTINCT *, coalesce(json_array_length(body, '$.results'), 0)::BIGINT AS records,
            CASE WHEN json_type(body, '$.metadata.resultset.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.metadata.resultset.count' AS BIGINT) END AS declared
        FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM {calls} WHERE status = 200)
        WHERE json_type(body) = 'OBJECT'
    )
    """


READABLE_CALLS_CTE = readable_calls_sql("feed_pages")
# Requires WITH RECURSIVE and one "chosen" call per page. "walked" holds the pages reached; "outcomes" has one row per request.
PAGINATION_STEPS_CTE = """
    steps AS (
        SELECT request_id, page_limit, page_offset, records
        FROM feed_requests JOIN chosen USING (request_id) WHERE page_offset = 1 AND page_limit >= 1
        UNION ALL
        SELECT s.request_id, s.page_limit, c.page_offset, c.records
        FROM steps s JOIN chosen c ON c.request_id = s.request_id AND c.page_offset = s.page_offset + s.page_limit
        WHERE s.records >= s.page_limit
    ),
    walked AS (
        SELECT c.*, bool_or(s.records < s.page_limit) OVER (PARTITION BY request_id) AS completed
        FROM steps s JOIN chosen c USING (request_id, page_offset)
    ),
    outcomes AS (
        SELECT request_id, page_limit, coalesce(bool_or(completed), false) AS completed,
            count(page_offset) AS pages_read, coalesce(sum(records), 0)::BIGINT AS records_read,
            max(declared) FILTER (page_offset = 1) AS declared_count, max(sent_ms) AS last_sent_ms
        FROM feed_requests LEFT JOIN walked USING (request_id)
        GROUP BY ALL
    )
"""
PAGINATION_CTE = f"""
    {READABLE_CALLS_CTE},
    chosen AS (
        SELECT * FROM readable WHERE attempt BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY attempt) = 1
    ),
    {PAGINATION_STEPS_CTE}
"""


def explode_results_sql(pages: str) -> str:
    """Build the ``elements`` CTE, which explodes the results arrays in ``pages`` into one row per element."""
    return f"""
    elements AS (
        SELECT request_id, page_offset, attempt, record_no::INTEGER AS record_no,
            coalesce(element::VARCHAR, 'null') AS record_json,
            CASE WHEN json_type(element, '$.station') = 'VARCHAR' THEN element ->> '$.station' END AS station,
            CASE WHEN json_type(element, '$.date') = 'VARCHAR' THEN element ->> '$.date' END AS date_text
        FROM (
            SELECT *, unnest(json_extract(body, '$.results[*]')) AS element, unnest(range(1, records + 1)) AS record_no
            FROM {pages}
        )
    )
    """


# Requires WITH RECURSIVE. "valid" holds the rows loaded from completed feed requests.
LOADED_FEED_CTE = f"""
    {PAGINATION_CTE}, {explode_results_sql("(SELECT * FROM walked WHERE completed)")},
    fetched AS (
        SELECT record_json AS payload, run_ts AS ingestion_ts FROM elements JOIN feed_requests USING (request_id)
    ),
    {validated_sql("fetched")}
"""
