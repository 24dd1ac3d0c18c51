"""Shared DuckDB SQL fragments for the reference queries that define expected results.

Each package keeps its reference SQL in a ``sql`` module next to its queries. The SQL favours
readability over performance, and the tests compare every query against its reference.
"""

from hubloom.advertising.feeds import CAMPAIGNS, FEEDS
from hubloom.functions.parsing import MISSING_TOKENS
from hubloom.schema import DATE, TEXT, TIMESTAMP, Feed, FeedField


def union_all_sql(queries: list[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def quote_literals(values: list[str] | tuple[str, ...]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def all_not_null(columns: list[str] | tuple[str, ...]) -> str:
    """Return a predicate that requires every column to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def cleansed(feed: Feed) -> str:
    """Return a subquery of the feed's rows with no nulls in the essential fields."""
    return f"(FROM {feed.table} WHERE {all_not_null(feed.essential)})"


def latest_records_sql(feed: Feed) -> str:
    """Return a subquery of the most recently loaded record for each business key."""
    window = (
        f"PARTITION BY {', '.join(feed.business_key)} ORDER BY load_ts DESC, load_id"
    )
    return f"(FROM {cleansed(feed)} QUALIFY row_number() OVER ({window}) = 1)"


def deduplicate_per_load_sql(feed: Feed) -> str:
    """Return a subquery that deduplicates each load by business key, keeping the first row."""
    window = f"PARTITION BY {', '.join(feed.business_key)}, load_ts ORDER BY load_id"
    return f"(FROM {cleansed(feed)} QUALIFY row_number() OVER ({window}) = 1)"


def rounded_ratio(amount: str, count: str, sql_type: str = "DECIMAL(15,6)") -> str:
    """Return SQL for ``amount / count``, or 0 when ``count`` is zero or null.

    The result is rounded half-up to six decimal places using integer arithmetic.
    """
    scaled_amount = f"CAST(CAST({amount} AS DECIMAL(38,2)) * 1000000 AS HUGEINT)"
    quotient = (
        f"sign({amount}) * ((2 * abs({scaled_amount}) + {count}) // (2 * {count}))"
    )
    scaled_ratio = (
        f"CAST(if({count} > 0, {quotient}, {scaled_amount} * 0) AS DECIMAL(31,0))"
    )
    return f"TRY_CAST({scaled_ratio} * 0.000001 AS {sql_type})"


IMPRESSIONS_CTE = """
shows AS (
    FROM fct_banners_show
    WHERE banner_id IS NOT NULL AND campaign_id IS NOT NULL AND user_id IS NOT NULL
      AND geo IS NOT NULL AND show_ts IS NOT NULL AND os IS NOT NULL
), impression_rows AS (
    SELECT *, coalesce(is_clicked = 1, false) AS clicked, show_ts::DATE AS event_date
    FROM shows
    QUALIFY row_number() OVER (
        PARTITION BY banner_id, campaign_id, user_id, geo, show_ts ORDER BY load_ts DESC, load_id
    ) = 1
)"""

DELIVERY_COUNTS_SQL = "count(*) AS impressions, count(*) FILTER (clicked) AS clicks"

PRICE_COLUMNS_SQL = f"""
daily_budget::DECIMAL(15,2) AS daily_budget,
{rounded_ratio("1000 * daily_budget", "impressions")} AS cpm,
{rounded_ratio("daily_budget", "clicks")} AS cpc,
{rounded_ratio("clicks", "impressions", "DECIMAL(10,6)")} AS ctr"""


def campaign_status_sql(as_of_date: str) -> str:
    """Return SQL for a campaign's status on the given date."""
    return f"""CASE WHEN {as_of_date} BETWEEN start_date AND end_date THEN 'active'
                    WHEN {as_of_date} > end_date THEN 'completed' ELSE 'draft' END"""


FEED_STEMS_SQL = quote_literals([feed.stem for feed in FEEDS])

CSV_RECORDS_CTE = """
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(
            if(is_header, regexp_replace(line_text, '^' || chr(65279), ''), line_text) || ';',
            '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY folder_id, file_name) AS is_header
        FROM feed_lines)
), headers AS (
    FROM split_lines WHERE is_header
), csv_records AS (
    SELECT r.*, h.cells AS names
    FROM split_lines r JOIN headers h USING (folder_id, file_name)
    WHERE NOT r.is_header AND r.line_text <> ''
)"""

JSON_OBJECTS_CTE = """
objects AS (
    SELECT *, coalesce(nullif(body ->> '_source', ''), 'unknown') AS source
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS body FROM topic_messages)
    WHERE json_type(body) = 'OBJECT'
)"""


def parse_field_sql(feed: Feed, field: FeedField, raw_expr: str) -> str:
    """Return SQL that parses a raw string as the field's type, giving null if it is invalid."""
    if field.type == TEXT:
        return raw_expr
    raw_expr = f"trim({raw_expr}, ' ')"
    iso_date = r"\d{4}-\d\d-\d\d"
    if field.type == TIMESTAMP:
        pattern = rf"{iso_date}([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?"
        offset = rf"ltrim(regexp_extract({raw_expr}, '[+-]\d\d:\d\d$'), '+')"
        value = rf"""TRY_CAST(regexp_replace({raw_expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - TRY_CAST(coalesce(nullif({offset}, ''), '00:00') || ':00' AS INTERVAL)"""
    elif field.type == DATE and feed is CAMPAIGNS:
        pattern = r"\d\d?\.\d\d?\.\d{4}"
        value = f"try_strptime({raw_expr}, '%d.%m.%Y')::DATE"
    else:
        fraction = r"\.\d+" if field.name == "daily_budget" else r"\.0"
        pattern = iso_date if field.type == DATE else rf"[+-]?\d+({fraction})?"
        value = f"TRY_CAST({raw_expr} AS {field.type.simpleString()})"
    return f"CASE WHEN regexp_full_match({raw_expr}, '{pattern}') THEN {value} END"


def _parse_rows_sql(feed: Feed, from_clause: str, raw_exprs: list[str]) -> str:
    """Add ``raw_<name>`` and typed columns, and the first validation error as ``fault``."""
    raw_cols = [
        f"CASE WHEN {expr} NOT IN ({quote_literals(MISSING_TOKENS)}) THEN {expr} END AS raw_{field.name}"
        for field, expr in zip(feed.fields, raw_exprs)
    ]
    typed_cols = [
        f"{parse_field_sql(feed, f, f'raw_{f.name}')} AS {f.name}" for f in feed.fields
    ]
    rules = [
        *(
            (f"raw_{f.name} IS NULL", "missing_value", f)
            for f in feed.fields
            if f.required
        ),
        *(
            (f"raw_{f.name} IS NOT NULL AND {f.name} IS NULL", "unreadable", f)
            for f in feed.fields
            if not f.lenient
        ),
        *(
            (f"length({f.name}) > {f.max_length}", "too_long", f)
            for f in feed.fields
            if f.max_length
        ),
    ]
    cases = " ".join(
        f"WHEN {condition} THEN ['{error}', '{f.name}']"
        for condition, error, f in rules
    )
    return f"""(
        SELECT *, CASE {cases} END AS fault
        FROM (SELECT *, {", ".join(typed_cols)} FROM (SELECT *, {", ".join(raw_cols)} FROM {from_clause})))"""


def parse_csv_records_sql(feed: Feed) -> str:
    """Return a subquery that parses and validates the feed's rows in :data:`CSV_RECORDS_CTE`."""
    raw_exprs = [
        f"""cells[coalesce(list_position(names, '{f.header}'),
                           list_position(names, '{f.plain_header}'))]"""
        for f in feed.fields
    ]
    return _parse_rows_sql(
        feed, f"csv_records WHERE file_name = '{feed.file_name}'", raw_exprs
    )


def parse_json_messages_sql(feed: Feed) -> str:
    """Return a subquery that parses and validates the feed's rows in :data:`JSON_OBJECTS_CTE`."""
    raw_exprs = [f"""(body ->> '$."{field.header}"')""" for field in feed.fields]
    return _parse_rows_sql(feed, f"objects WHERE source = '{feed.stem}'", raw_exprs)
