"""Objects of the landing area: alerts, uploads, extracted documents, replies.

The landing table is an object-store listing shaped like a ``binaryFile``
read (``path, modificationTime, length, content``). Every object is decoded
and parsed with native JSON / VARIANT / CSV-text expressions, one row per
object, so the work spreads over however many objects land; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import dashboard_band, is_whole_json

# Python-style outer white space (str.strip), used where text must be trimmed
# of new lines and tabs as well as spaces.
_OUTER_WS = r"^[\s\x1c-\x1f\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+|[\s\x1c-\x1f\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _OUTER_WS, "")


def utf8_or_latin1(content: Column) -> Column:
    """Text of the bytes: UTF-8 when they are valid UTF-8, else Latin-1."""
    as_utf8 = content.cast("string")
    return F.when(F.is_valid_utf8(content.cast("string")), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def under(landing: DataFrame, prefix: str) -> DataFrame:
    return landing.where(F.col("path").startswith(prefix))


# ---------------------------------------------------------------- alerts

def alert_documents(landing: DataFrame) -> DataFrame:
    """Alert objects whose content is a JSON object, with their raw fields."""
    a = under(landing, "alerts/").select("path", F.col("content").cast("string").alias("__t"))
    a = a.where(F.json_object_keys("__t").isNotNull() & is_whole_json("__t"))

    def field(name: str) -> Column:
        return F.get_json_object("__t", f"$.{name}")

    return a.select(
        "path",
        field("district").alias("district"),
        field("level").alias("level"),
        field("title").alias("title"),
        field("description").alias("description"),
        field("trigger").alias("trigger"),
        field("actions").alias("actions_json"),
        field("time").alias("time_text"),
        field("raw_score").try_cast("double").alias("raw_score"),
        F.try_to_timestamp(field("time")).alias("time"),
    )


def latest_alerts(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest alerts with a readable time; rank 1 is the newest."""
    top = alerts.where(F.col("time").isNotNull()).orderBy(F.col("time").desc(), F.col("path").asc()).limit(n)
    # ``top`` holds at most n rows, so numbering it needs no partitioning.
    w = Window.orderBy(F.col("time").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).alias("rank"), "path", "district", "level", "title", "time")


def _plural(n: Column, unit: str, plural_when_not_one: bool = False) -> Column:
    s = (n != 1) if plural_when_not_one else (n > 1)
    return F.concat(n.cast("string"), F.lit(f" {unit}"), F.when(s, "s").otherwise(""), F.lit(" ago"))


def time_ago(time_text: Column, time: Column, now: str) -> Column:
    """Age of an alert in the largest whole unit, never negative."""
    secs = F.greatest(
        F.floor(F.unix_micros(F.to_timestamp(F.lit(now))) / 1e6 - F.unix_micros(time) / 1e6), F.lit(0)
    ).cast("bigint")
    days, hours, minutes = F.floor(secs / 86400), F.floor(secs / 3600), F.floor(secs / 60)
    return (
        F.when(time_text.isNull(), F.lit("just now"))
        .when(time.isNull(), time_text)
        .when(days > 0, _plural(days, "day"))
        .when(hours > 0, _plural(hours, "hour"))
        .when(minutes > 0, _plural(minutes, "minute"))
        .otherwise(_plural(secs, "second", plural_when_not_one=True))
    )


def alert_feed(alerts: DataFrame, now: str) -> DataFrame:
    """Every alert in the dashboard feed shape, with defaults, level and age."""
    is_list = F.ltrim("actions_json").startswith("[")
    actions = F.coalesce(F.when(is_list, F.from_json("actions_json", "array<string>")), F.array().cast("array<string>"))
    return alerts.select(
        "path",
        F.coalesce("district", F.lit("Unknown")).alias("district"),
        F.coalesce(F.col("level"), dashboard_band(100.0 * F.coalesce("raw_score", F.lit(0.0)))).alias("level"),
        F.coalesce("title", F.lit("Alert")).alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("trigger", F.lit("")).alias("trigger"),
        actions.alias("actions"),
        time_ago(F.col("time_text"), F.col("time"), now).alias("age"),
    )


def alerts_by_district(feed_with_district: DataFrame, districts: DataFrame) -> DataFrame:
    """Pairs (district, alert) where the alert's district text contains the
    district text, case-sensitive.

    Instead of comparing every alert with every district, each alert's
    district text is expanded into its substrings up to the longest district
    name, and those are equi-joined with the district names: the work is
    bounded by text length, not by the product of the two tables.
    """
    # Longest district name: one number, needed inside the array expressions.
    longest = districts.agg(F.max(F.length("district"))).first()[0] or 0
    text = F.col("alert_district")
    n = F.length(text)
    lengths = F.sequence(F.lit(0), F.least(n, F.lit(int(longest))))
    subs = F.array_distinct(
        F.flatten(
            F.transform(
                lengths,
                lambda ln: F.transform(F.sequence(F.lit(1), n - ln + 1), lambda s: F.substring(text, s, ln)),
            )
        )
    )
    expanded = feed_with_district.select(
        "path", "title", "level", F.explode(subs).alias("district")
    )
    return expanded.join(districts.select("district").distinct(), "district", "inner").select(
        "district", "path", "title", "level"
    )


# ---------------------------------------------------------------- uploads

_CSV_FIELDS = r""",(?=(?:[^"]*"[^"]*")*[^"]*$)"""


def clean_name(c: Column) -> Column:
    """Snake-case column name: lower-cased, non-alphanumeric runs made '_',
    outer '_' stripped, 'col' when empty, 'c_' before a leading digit."""
    x = F.regexp_replace(F.lower(F.trim(c)), r"[^a-z0-9]+", "_")
    x = F.regexp_replace(x, r"^_+|_+$", "")
    x = F.when(x == "", F.lit("col")).otherwise(x)
    return F.when(x.rlike(r"^[0-9]"), F.concat(F.lit("c_"), x)).otherwise(x)


def unique_names(names: Column) -> Column:
    """Names made unique in order: a taken name gets the smallest free ``_k``."""

    def step(acc, x):
        free_k = F.array_min(
            F.filter(
                F.sequence(F.lit(1), F.size(acc) + 1),
                lambda k: ~F.array_contains(acc, F.concat(x, F.lit("_"), k.cast("string"))),
            )
        )
        name = F.when(F.array_contains(acc, x), F.concat(x, F.lit("_"), free_k.cast("string"))).otherwise(x)
        return F.concat(acc, F.array(name))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def upload_files(landing: DataFrame) -> DataFrame:
    """Every upload with its name, extension, decoded text and lines."""
    u = under(landing, "uploads/")
    name = file_name(F.col("path"))
    dot = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    text = utf8_or_latin1(F.col("content"))
    return u.select(
        "path",
        name.alias("file_name"),
        F.lower(dot).alias("ext"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("stem"),
        text.alias("text"),
    ).withColumn("lines", F.split(F.regexp_replace("text", r"\r?\n$", ""), r"\r?\n"))


def header_fields(line: Column) -> Column:
    """The first CSV record's fields with quotes removed."""
    fields = F.split(line, _CSV_FIELDS)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(r'^\s*".*"\s*$'),
            F.regexp_replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1), '""', '"'),
        ).otherwise(f),
    )


def csv_headers(files: DataFrame) -> DataFrame:
    """Cleaned, unique column names of every CSV upload with a header line."""
    csv = files.where((F.col("ext") == ".csv") & (F.coalesce(F.col("lines")[0], F.lit("")) != ""))
    withnames = csv.select(
        "path",
        clean_name(F.col("stem")).alias("table_name"),
        header_fields(F.col("lines")[0]).alias("raw"),
    ).withColumn("clean", unique_names(F.transform("raw", clean_name)))
    return withnames.select(
        "path", "table_name", F.posexplode(F.arrays_zip("raw", "clean")).alias("pos", "z")
    ).select(
        "path", "table_name", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.raw").alias("raw_name"), F.col("z.clean").alias("column_name"),
    )


def data_rows(lines: Column) -> Column:
    """Lines after the header that are not empty."""
    return F.size(F.filter(F.slice(lines, 2, 1 << 30), lambda ln: ln != "")).cast("bigint")


def upload_texts(files: DataFrame) -> DataFrame:
    """Each CSV's text from its header line on, without empty lines, with the
    cleaned column names and a key that files with the same header share."""
    kept = files.withColumn("lines", F.filter("lines", lambda line: line != ""))
    header = F.col("lines")[0]
    return kept.select(
        "table_name",
        F.xxhash64(header).alias("header_key"),
        unique_names(F.transform(header_fields(header), clean_name)).alias("names"),
        F.array_join("lines", "\n").alias("value"),
    )


# ---------------------------------------------------------------- extracted documents

_DOC_SCHEMA = (
    "text string, pages array<struct<layout: struct<textAnchor: struct<"
    "textSegments: array<struct<startIndex: string, endIndex: string>>>>>>"
)


def document_name(path: Column) -> Column:
    """The name of the upload that an extracted object belongs to."""
    return F.regexp_replace(file_name(path), r"\.json$", "")


def document_pages(landing: DataFrame) -> DataFrame:
    """One text row per page of each extracted document, sliced by its anchors."""
    docs = under(landing, "extracted/").select(
        "path", F.col("content").cast("string").alias("__t")
    ).where(F.json_object_keys("__t").isNotNull() & is_whole_json("__t"))
    docs = docs.select(
        document_name(F.col("path")).alias("file_name"),
        F.from_json("__t", _DOC_SCHEMA).alias("d"),
    )

    def offset(x: Column) -> Column:
        return F.coalesce(x.try_cast("double").cast("bigint"), F.lit(0).cast("bigint"))

    def page_text(p: Column) -> Column:
        segs = F.coalesce(p["layout"]["textAnchor"]["textSegments"], F.array())
        pieces = F.transform(
            segs,
            lambda s: F.substring(
                F.col("d.text"),
                (offset(s["startIndex"]) + 1).cast("int"),
                F.greatest(offset(s["endIndex"]) - offset(s["startIndex"]), F.lit(0)).cast("int"),
            ),
        )
        return strip_ws(F.array_join(pieces, ""))

    has_pages = F.coalesce(F.size("d.pages"), F.lit(0)) > 0
    # Pages are cut before they become rows, so that no row carries the whole document.
    paged = docs.where(has_pages).select(
        "file_name", F.posexplode(F.transform("d.pages", page_text)).alias("i", "text_content")
    ).select("file_name", (F.col("i") + 1).cast("int").alias("page_number"), "text_content")
    whole = docs.where(~has_pages).select(
        "file_name", F.lit(1).alias("page_number"), strip_ws(F.coalesce("d.text", F.lit(""))).alias("text_content")
    )
    return paged.unionByName(whole)


# ---------------------------------------------------------------- stored text-model replies

CODE_FENCE = "```(?:json)?"
# What a line of a written list starts with: a number and a dot, or a bullet.
LIST_MARKER = r"^(?:\d+\.|[*•-])\s+"

# Defaults used when a district advice reply yields no action.
DEFAULT_ADVICE_ACTION = "Review current operational data and identify key areas for improvement"
DEFAULT_ADVICE_CONFIDENCE = 0.1
DEFAULT_ADVICE_EXPLANATION = "Unable to generate specific recommendations from provided context"
NO_EXPLANATION = "No explanation provided"

# Factors given to every department when a factor reply yields nothing.
DEFAULT_FACTORS = [
    ("Operational efficiency review needed", "🟡"),
    ("Resource allocation assessment", "🔴"),
]
DEFAULT_FACTOR_STATUS = "⚠️"


def clean_reply(content: Column) -> Column:
    """Reply text trimmed, code fences removed, cut to its outermost ``{...}`` span."""
    unfenced = strip_ws(F.regexp_replace(content.cast("string"), CODE_FENCE, ""))
    first, last = F.instr(unfenced, "{"), F.length(unfenced) - F.instr(F.reverse(unfenced), "}") + 1
    return F.when((first > 0) & (last <= F.length(unfenced)) & (last > first), unfenced.substr(first, last - first + 1)).otherwise(unfenced)


def reply_value(text: Column) -> Column:
    """The reply's JSON value; NULL if the text is anything more or less than one."""
    return F.when(is_whole_json(text), F.try_parse_json(text))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_vtype(v) == "STRING", F.lit(False))


def _string_list(v: Column, path: str) -> Column:
    """Items of a JSON list as trimmed texts (strings as is, others as JSON)."""
    items = F.try_variant_get(v, path, "array<variant>")
    return F.transform(
        items,
        lambda x: F.when(_is_string(x), F.trim(F.try_variant_get(x, "$", "string"))).otherwise(
            F.coalesce(F.try_variant_get(x, "$.text", "string"), F.to_json(x))
        ),
    )


def _non_blank(arr: Column) -> Column:
    return F.filter(arr, lambda a: a.isNotNull() & (F.trim(a) != ""))


def advice_replies(landing: DataFrame) -> DataFrame:
    """District advice replies validated or normalised into actions,
    confidence and explanation."""
    r = under(landing, "replies/district/").select("path", clean_reply(F.col("content")).alias("t"))
    r = r.withColumn("v", reply_value(F.col("t")))

    conf_v = F.try_variant_get("v", "$.confidence", "variant")
    conf_num = F.when(F.coalesce(_vtype(conf_v).isin("BIGINT", "DOUBLE", "DECIMAL", "INT", "FLOAT", "SMALLINT", "TINYINT") | _vtype(conf_v).startswith("DECIMAL"), F.lit(False)),
                      F.try_variant_get("v", "$.confidence", "double"))
    actions_raw = F.try_variant_get("v", "$.actions", "array<variant>")
    valid_actions = F.filter(
        F.transform(actions_raw, lambda x: F.when(_is_string(x), F.try_variant_get(x, "$", "string"))),
        lambda a: a.isNotNull() & (F.trim(a) != ""),
    )
    expl = F.try_variant_get("v", "$.explanation", "string")
    valid = (
        F.coalesce(F.size(valid_actions) > 0, F.lit(False))
        & conf_num.isNotNull() & (conf_num >= 0) & (conf_num <= 1)
        & F.coalesce(F.trim(expl) != "", F.lit(False))
    )

    def first_non_empty(*arrs):
        out = F.lit(None).cast("array<string>")
        for a in reversed(arrs):
            out = F.when(F.coalesce(F.size(a) > 0, F.lit(False)), a).otherwise(out)
        return out

    text_for_lines = F.when(F.col("v").isNull(), F.col("t")).otherwise(F.to_json(F.col("v")))
    lines = F.transform(F.split(text_for_lines, "\n"), strip_ws)
    bullets = F.transform(
        F.filter(lines, lambda ln: ln.rlike(LIST_MARKER)), lambda ln: F.regexp_replace(ln, LIST_MARKER, "")
    )
    data_actions = F.transform(
        F.try_variant_get("v", "$.data.actions", "array<variant>"),
        lambda x: F.trim(F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x))),
    )
    norm_actions = first_non_empty(
        _non_blank(_string_list(F.col("v"), "$.actions")),
        _non_blank(_string_list(F.col("v"), "$.recommendations")),
        _non_blank(_string_list(F.col("v"), "$.recommended_actions")),
        _non_blank(bullets),
        _non_blank(data_actions),
    )
    raw_conf = F.coalesce(
        F.try_variant_get("v", "$.confidence", "double"),
        F.try_variant_get("v", "$.confidence", "string").try_cast("double"),
        F.try_variant_get("v", "$.score", "double"),
        F.try_variant_get("v", "$.score", "string").try_cast("double"),
        F.lit(0.5),
    )
    norm_conf = F.when(F.isnan(raw_conf), 0.5).otherwise(F.least(F.greatest(raw_conf, F.lit(0.0)), F.lit(1.0)))
    norm_expl = F.coalesce(
        F.try_variant_get("v", "$.explanation", "string"),
        F.try_variant_get("v", "$.reason", "string"),
        F.try_variant_get("v", "$.rationale", "string"),
        F.lit(NO_EXPLANATION),
    )
    has = F.coalesce(F.size(norm_actions) > 0, F.lit(False))
    return r.select(
        "path",
        valid.alias("valid"),
        F.when(valid, valid_actions)
        .when(has, norm_actions)
        .otherwise(F.array(F.lit(DEFAULT_ADVICE_ACTION)))
        .alias("actions"),
        F.when(valid, conf_num).when(has, norm_conf).otherwise(F.lit(DEFAULT_ADVICE_CONFIDENCE)).alias("confidence"),
        F.when(valid, expl).when(has, norm_expl).otherwise(F.lit(DEFAULT_ADVICE_EXPLANATION)).alias("explanation"),
    )


def _factor(name: Column, status: Column) -> Column:
    return F.struct(F.trim(name).alias("name"), F.trim(status).alias("status"))


def _strict_factors(items: Column) -> Column:
    """Factors whose name and status are non-blank strings, trimmed."""
    pairs = F.transform(
        items,
        lambda f: F.when(
            _is_string(F.try_variant_get(f, "$.name", "variant"))
            & _is_string(F.try_variant_get(f, "$.status", "variant")),
            _factor(F.try_variant_get(f, "$.name", "string"), F.try_variant_get(f, "$.status", "string")),
        ),
    )
    return F.filter(pairs, lambda p: p.isNotNull() & (p["name"] != "") & (p["status"] != ""))


def _lenient_factors(items: Column) -> Column:
    """Factors from strings (status defaulted) or objects (name/factor, status/level)."""
    pairs = F.transform(
        items,
        lambda f: F.when(
            _is_string(f), _factor(F.try_variant_get(f, "$", "string"), F.lit(DEFAULT_FACTOR_STATUS))
        ).otherwise(
            _factor(
                F.coalesce(
                    F.try_variant_get(f, "$.name", "string"), F.try_variant_get(f, "$.factor", "string"), F.to_json(f)
                ),
                F.coalesce(
                    F.try_variant_get(f, "$.status", "string"), F.try_variant_get(f, "$.level", "string"),
                    F.lit(DEFAULT_FACTOR_STATUS),
                ),
            )
        ),
    )
    return F.filter(pairs, lambda p: p.isNotNull() & (p["name"] != "") & (p["status"] != ""))


def _dept_entries(v: Column, path: str, strict: bool) -> Column:
    """``array<struct<department, factors>>`` from a list of {id|department, factors}."""
    items = F.try_variant_get(v, path, "array<variant>")
    conv = _strict_factors if strict else _lenient_factors
    entries = F.transform(
        items,
        lambda it: F.struct(
            F.trim(
                F.coalesce(F.try_variant_get(it, "$.id", "string"), F.lit(None) if strict else F.try_variant_get(it, "$.department", "string"))
            ).alias("department"),
            conv(F.coalesce(F.try_variant_get(it, "$.factors", "array<variant>"), F.array().cast("array<variant>"))).alias("factors"),
        ),
    )
    return F.filter(entries, lambda e: e["department"].isNotNull() & (e["department"] != "") & (F.size(e["factors"]) > 0))


def _keyed_entries(v: Column, path: str) -> Column:
    """Departments from an object whose keys map to non-empty lists."""
    m = F.try_variant_get(v, path, "map<string,variant>")
    entries = F.transform(
        F.map_entries(m),
        lambda kv: F.struct(
            F.trim(kv["key"]).alias("department"),
            _lenient_factors(F.coalesce(F.try_variant_get(kv["value"], "$", "array<variant>"), F.array().cast("array<variant>"))).alias("factors"),
        ),
    )
    return F.filter(entries, lambda e: (e["department"] != "") & (F.size(e["factors"]) > 0))


def factor_replies(landing: DataFrame) -> DataFrame:
    """Department factor replies flattened to one row per department factor.

    The first shape that a reply has decides, even if it then holds no usable
    factor; such a reply gets the defaults. Factors of a department named
    more than once are numbered together.
    """
    r = under(landing, "replies/department/").select("path", clean_reply(F.col("content")).alias("t"))
    r = r.withColumn("v", reply_value(F.col("t")))
    v = F.col("v")
    all_factors = F.array(
        F.struct(
            F.lit("all").alias("department"),
            _strict_factors(F.try_variant_get(v, "$.factors", "array<variant>")).alias("factors"),
        )
    )
    all_factors = F.filter(all_factors, lambda e: F.coalesce(F.size(e["factors"]) > 0, F.lit(False)))

    def is_list(path: str) -> Column:
        return F.try_variant_get(v, path, "array<variant>").isNotNull()

    def has_lists(path: str) -> Column:
        values = F.map_values(F.try_variant_get(v, path, "map<string,variant>"))
        return F.exists(values, lambda x: F.coalesce(F.size(F.try_variant_get(x, "$", "array<variant>")) > 0, F.lit(False)))

    shapes = [
        (is_list("$.factors"), all_factors, "valid"),
        (is_list("$.factorsByDepartment"), _dept_entries(v, "$.factorsByDepartment", strict=True), "valid"),
        (is_list("$"), _dept_entries(v, "$", strict=False), "normalised"),
        (has_lists("$"), _keyed_entries(v, "$"), "normalised"),
        (is_list("$.data.factorsByDepartment"), _dept_entries(v, "$.data.factorsByDepartment", strict=False), "normalised"),
        (is_list("$.data"), _dept_entries(v, "$.data", strict=False), "normalised"),
        (has_lists("$.data"), _keyed_entries(v, "$.data"), "normalised"),
    ]
    chosen = F.lit(None).cast("array<struct<department:string,factors:array<struct<name:string,status:string>>>>")
    outcome = F.lit("default")
    for fits, arr, label in reversed(shapes):
        chosen = F.when(fits, F.when(F.size(arr) > 0, arr)).otherwise(chosen)
        outcome = F.when(fits, F.when(F.size(arr) > 0, F.lit(label)).otherwise("default")).otherwise(outcome)
    default = F.array(
        F.struct(
            F.lit("all").alias("department"),
            F.array(*[F.struct(F.lit(n).alias("name"), F.lit(s).alias("status")) for n, s in DEFAULT_FACTORS]).alias("factors"),
        )
    )
    error = F.array(
        F.struct(
            F.lit("all").alias("department"),
            F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("status"))).alias("factors"),
        )
    )
    r = r.select(
        "path",
        F.when(v.isNull(), error).otherwise(F.coalesce(chosen, default)).alias("depts"),
        F.when(v.isNull(), F.lit("error")).otherwise(outcome).alias("outcome"),
    )
    named = r.select("path", "outcome", "depts", F.explode(F.array_distinct("depts.department")).alias("department"))
    own = F.filter("depts", lambda d: d["department"] == F.col("department"))
    factors = F.flatten(F.transform(own, lambda d: d["factors"]))
    per_dept = named.select("path", "outcome", "department", F.posexplode(F.slice(factors, 1, 3)).alias("i", "f"))
    return per_dept.select(
        "path", "department",
        F.when(F.col("outcome") == "error", F.lit(0)).otherwise(F.col("i") + 1).cast("int").alias("ordinal"),
        F.col("f.name").alias("name"), F.col("f.status").alias("status"), "outcome",
    )
