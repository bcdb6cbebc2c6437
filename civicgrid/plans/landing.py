"""Reports and jobs over the landing area: alerts, uploads, documents, replies."""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicgrid.sources import landing as L
from civicgrid.session import work_dir, write_table
from civicgrid.sources.tables import Tables

# Reference instant for alert ages, so the feed is reproducible.
DEFAULT_NOW = "2025-01-01T00:00:00Z"
ALERT_LIMIT = 5
# Names the folders of loaded tables; no cleaned column name has a hyphen, so it clashes with none.
TABLE_PARTITION = "table-name"


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).landing


def latest_alerts(spark: SparkSession, root: str, n: int = ALERT_LIMIT) -> DataFrame:
    """The newest stored alerts for the dashboard headline."""
    return L.latest_alerts(L.alert_documents(_landing(spark, root)), n)


def alert_feed(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Every stored alert in the dashboard feed shape."""
    return L.alert_feed(L.alert_documents(_landing(spark, root)), now)


def clean_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, unique column names and table name of every uploaded CSV."""
    return L.csv_headers(L.upload_files(_landing(spark, root)))


def _report(landing: DataFrame) -> DataFrame:
    files = L.upload_files(landing)
    pages = L.document_pages(landing).groupBy("file_name").agg(F.count(F.lit(1)).alias("pages"))
    # A document counts as extracted as soon as its object is there, even if no page can be read from it.
    extracted = L.under(landing, "extracted/").where(F.col("path").endswith(".json"))
    extracted = extracted.select(L.document_name(F.col("path")).alias("doc_name")).distinct()
    pages = extracted.join(pages, F.col("doc_name") == F.col("file_name"), "left").select(
        "doc_name", F.coalesce("pages", F.lit(0)).alias("pages")
    )
    rows = L.data_rows(F.col("lines"))
    is_csv = F.col("ext") == ".csv"
    is_pdf = F.col("ext") == ".pdf"
    joined = files.join(pages, files["file_name"] == pages["doc_name"], "left")
    ok = F.when(is_csv, rows > 0).when(is_pdf, F.col("pages").isNotNull()).otherwise(F.lit(False))
    loaded = F.when(is_csv, rows).when(is_pdf, F.coalesce("pages", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    message = (
        F.when(is_csv & (rows > 0), F.format_string("Loaded %d rows", rows))
        .when(is_csv, F.lit("No rows"))
        .when(is_pdf & F.col("pages").isNotNull(), F.format_string("Extracted %d pages", F.col("pages")))
        .when(is_pdf, F.lit("No extracted text"))
        .otherwise(F.concat(F.lit("Unsupported file type: "), F.col("ext")))
    )
    return joined.select(
        "path", "file_name", "ext", "stem",
        F.when(is_csv, L.clean_name(F.col("stem"))).alias("table_name"),
        ok.alias("ok"), loaded.alias("rows_loaded"), message.alias("message"),
    )


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per uploaded file: loaded or not, rows, and why."""
    return _report(_landing(spark, root)).select("path", "ext", "ok", "rows_loaded", "message")


def document_page_text(spark: SparkSession, root: str) -> DataFrame:
    """One text row per page of each extracted document."""
    return L.document_pages(_landing(spark, root))


def advice_reply_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stored district advice replies as validated actions, confidence and explanation."""
    return L.advice_replies(_landing(spark, root))


def factor_reply_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stored department factor replies as one row per department factor."""
    return L.factor_replies(_landing(spark, root))


def upload_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every accepted CSV upload as its own table and report each file.

    Under ``out_dir`` (a new folder of the session's checkpoint folder if not
    given) this writes

    * ``tables/table-name=<name>``: one table per CSV, created or replaced,
      with cleaned column names; of files that share a table name, the last
      path is loaded;
    * ``document_pages``: the pages of extracted documents; a page that is
      there already with the same text is not added again;
    * ``ingest_report``: the outcome of every file, which is also returned.

    Files with the same header line are read and written by one job and share
    their inferred column types, so the number of jobs grows with the kinds of
    files, not with the files. A header that fails is reported for its files
    and does not stop the others.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    landing = _landing(spark, root)
    report = write_table(_report(landing), "upload-report")
    loads = report.where(F.col("ok") & (F.col("ext") == ".csv")).groupBy("table_name").agg(F.max("path").alias("path"))
    staged = f"{work_dir(spark, 'upload-texts')}/texts"
    texts = L.upload_texts(L.upload_files(landing).join(loads, "path")).dropDuplicates(["table_name"])
    texts = write_table(texts, "upload-headers")
    # Every file's text becomes one text file, so that its header stays its first line.
    texts.select("header_key", F.col("table_name").alias(TABLE_PARTITION), "value").write.partitionBy(
        "header_key", TABLE_PARTITION
    ).text(staged)
    errors = {}
    for kind in texts.groupBy("header_key").agg(F.first("names").alias("names")).toLocalIterator():
        try:
            _load_tables(spark, f"{staged}/header_key={kind.header_key}", kind.names, f"{out_dir}/tables")
        except (PySparkException, ValueError) as failure:  # one bad header must not stop the others
            errors[kind.header_key] = f"{type(failure).__name__}: {failure}"
    _add_pages(L.document_pages(landing), f"{out_dir}/document_pages")
    failed = spark.createDataFrame(list(errors.items()), "header_key long, error string")
    failed = texts.join(failed, "header_key").select("table_name", "error")
    done = report.join(failed, "table_name", "left").select(
        "path", "file_name", "table_name",
        (F.col("ok") & F.col("error").isNull()).alias("ok"),
        F.when(F.col("error").isNull(), F.col("rows_loaded")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.coalesce("error", "message").alias("message"),
    )
    done.write.mode("overwrite").parquet(f"{out_dir}/ingest_report")
    return spark.read.schema(done.schema).parquet(f"{out_dir}/ingest_report")


def _load_tables(spark: SparkSession, texts: str, names: list[str], tables: str) -> None:
    """Parse the staged files of one header and replace the table of each."""
    reader = spark.read.option("header", "true").option("lineSep", "\n")
    found = reader.option("inferSchema", "true").option("recursiveFileLookup", "true").csv(texts).schema
    if len(found) != len(names):
        raise ValueError(f"{len(names)} column names for {len(found)} columns")
    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, found)]).add(TABLE_PARTITION, "string")
    rows = spark.read.schema(schema).option("header", "true").option("lineSep", "\n").csv(texts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TABLE_PARTITION).parquet(tables)


def _add_pages(pages: DataFrame, path: str) -> None:
    """Append the pages that the table at ``path`` does not hold yet, with the time of loading.

    A document extracted anew adds the pages whose text has changed; the
    latest ``loaded_at`` of a page tells which one holds.
    """
    pages = pages.distinct()
    try:
        known = pages.sparkSession.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        pages = pages.join(known, ["file_name", "page_number", "text_content"], "left_anti")
    pages.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(path)


# The stored alert documents as rows, one CTE named ``alerts``.
ALERT_ROWS_CTE = """
docs AS (SELECT path, decode(content) AS t FROM landing_objects WHERE starts_with(path, 'alerts/')),
alerts AS (
  SELECT path,
         json_extract_string(t, '$.district') AS district, json_extract_string(t, '$.level') AS level,
         json_extract_string(t, '$.title') AS title, json_extract_string(t, '$.description') AS description,
         json_extract_string(t, '$.trigger') AS trigger,
         CASE WHEN json_type(json_extract(t, '$.actions')) = 'ARRAY'
              THEN json_extract_string(t, '$.actions[*]') ELSE [] END AS actions,
         json_extract_string(t, '$.time') AS time_text,
         TRY_CAST(json_extract_string(t, '$.raw_score') AS DOUBLE) AS raw_score,
         timezone('UTC', TRY_CAST(json_extract_string(t, '$.time') AS TIMESTAMPTZ)) AS time
  FROM docs WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'
)"""

LATEST_ALERTS_SQL = "WITH " + ALERT_ROWS_CTE + """
SELECT row_number() OVER (ORDER BY time DESC, path)::INTEGER AS rank, path, district, level, title, time
FROM alerts WHERE time IS NOT NULL
ORDER BY time DESC, path LIMIT 5
"""

ALERT_FEED_SQL = "WITH " + ALERT_ROWS_CTE + """,
aged AS (
  SELECT *, greatest(floor(epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(time AT TIME ZONE 'UTC')), 0)::BIGINT AS secs
  FROM alerts
)
SELECT path, coalesce(district, 'Unknown') AS district,
       coalesce(level, CASE WHEN 100 * coalesce(raw_score, 0) >= 70 THEN 'critical'
                            WHEN 100 * coalesce(raw_score, 0) >= 50 THEN 'high'
                            WHEN 100 * coalesce(raw_score, 0) >= 30 THEN 'medium' ELSE 'low' END) AS level,
       coalesce(title, 'Alert') AS title, coalesce(description, '') AS description, coalesce(trigger, '') AS trigger,
       actions,
       CASE WHEN time_text IS NULL THEN 'just now'
            WHEN time IS NULL THEN time_text
            WHEN secs >= 86400 THEN (secs // 86400) || ' day' || CASE WHEN secs // 86400 > 1 THEN 's' ELSE '' END || ' ago'
            WHEN secs >= 3600 THEN (secs // 3600) || ' hour' || CASE WHEN secs // 3600 > 1 THEN 's' ELSE '' END || ' ago'
            WHEN secs >= 60 THEN (secs // 60) || ' minute' || CASE WHEN secs // 60 > 1 THEN 's' ELSE '' END || ' ago'
            ELSE secs || ' second' || CASE WHEN secs <> 1 THEN 's' ELSE '' END || ' ago' END AS age
FROM aged
"""

# Python-style outer white space, for DuckDB's regular expressions.
_WS_SQL = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _offset_sql(x: str) -> str:
    return f"coalesce(trunc(TRY_CAST(json_extract_string({x}) AS DOUBLE))::BIGINT, 0)"


DOCUMENT_PAGE_TEXT_SQL = f"""
WITH docs AS (
  SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.json$', '') AS file_name, decode(content) AS t
  FROM landing_objects WHERE starts_with(path, 'extracted/')
),
parsed AS (
  SELECT file_name, json_extract_string(t, '$.text') AS text,
         CASE WHEN json_type(json_extract(t, '$.pages')) = 'ARRAY' THEN json_extract(t, '$.pages[*]') ELSE [] END AS pages
  FROM docs WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'
),
paged AS (
  SELECT file_name, text, unnest(pages) AS p, generate_subscripts(pages, 1) AS page_number
  FROM parsed WHERE len(pages) > 0
)
SELECT file_name, page_number::INTEGER AS page_number,
       {_strip_sql('''array_to_string(list_transform(
           CASE WHEN json_type(json_extract(p, '$.layout.textAnchor.textSegments')) = 'ARRAY'
                THEN json_extract(p, '$.layout.textAnchor.textSegments[*]') ELSE [] END,
           lambda s: substring(text, ''' + _offset_sql("s, '$.startIndex'") + ''' + 1,
                               greatest(''' + _offset_sql("s, '$.endIndex'") + ' - ' + _offset_sql("s, '$.startIndex'") + ''', 0))), '')''')}
         AS text_content
FROM paged
UNION ALL
SELECT file_name, 1, {_strip_sql("coalesce(text, '')")} FROM parsed WHERE len(pages) = 0
"""
