"""The inbox: files waiting to be loaded, and their CSV records.

An inbox is two relations: its files (file_name, size_bytes, modified_at) and
their physical lines (file_name, line_no, line). Everything a load decides is
computed from them with DataFrame operations:

* the listing, routing, batch date and header test per file;
* CSV records: a record is one line unless a quoted field spans a line
  break. Each line either leaves the state "inside quotes" as it was, turns
  it over, or sets it. These effects are chained per (file, chunk of lines)
  and then over the chunks, so no single task ever holds a whole file,
  however large;
* fields: split JVM-side with one regular expression, quotes removed and
  doubled quotes undone; only an empty field is NULL;
* binding: by the header's names (case and surrounding space ignored) or by
  the headerless layout, with the outcome of every file.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.materialize import keep_as_is
from salesflow.functions import extract_batch_date, is_csv_candidate, is_header_line, route_file_type
from salesflow.schemas import SALES_FIELDS, STORES_FIELDS

# Lines per chunk of the distributed quote state.
CHUNK_LINES = 1 << 16

# A quoted field with doubled quotes inside, up to its closing quote. The
# possessive quantifiers keep Java's matcher from recursing on long fields.
_QUOTED = r'"(?:[^"]++|"")*+'

# One CSV field after a separating comma: quoted, or any run of non-commas. A
# quote opens a field only at its start; elsewhere it is text.
_FIELD = rf',({_QUOTED}"[^,]*+|[^,]*+)'

# A line, begun outside quotes, whose last field is still open at its end.
_LEFT_OPEN = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'

ALL_FIELDS = ["store_group", "store_token", "store_name", "transaction_id", "receipt_token",
              "transaction_time", "amount", "user_role"]
ENTITY_FIELDS = {"sales": SALES_FIELDS, "stores": STORES_FIELDS}

# Field positions of headerless files, by entity and width; the seven-field
# sales layout skips its sixth field (source_id).
HEADERLESS_POSITIONS = {
    ("sales", 6): {"store_token": 1, "transaction_id": 2, "receipt_token": 3, "transaction_time": 4,
                   "amount": 5, "user_role": 6},
    ("sales", 7): {"store_token": 1, "transaction_id": 2, "receipt_token": 3, "transaction_time": 4,
                   "amount": 5, "user_role": 7},
    ("stores", 3): {"store_group": 1, "store_token": 2, "store_name": 3},
}


def inbox_listing(files: DataFrame) -> DataFrame:
    """Files a run considers: names ending in lower-case `.csv`, not recursing."""
    return files.where(is_csv_candidate(F.col("file_name"))).select("file_name", "size_bytes")


def route_files(files: DataFrame) -> DataFrame:
    """Entity of each file from its name: stores, sales or NULL."""
    return files.select("file_name", route_file_type(F.col("file_name")).alias("entity"))


def batch_dates(files: DataFrame) -> DataFrame:
    """Batch date of each file from its name."""
    return files.select("file_name", extract_batch_date(F.col("file_name")).alias("batch_date"))


def split_fields(record: Column) -> Column:
    """CSV fields of one record text: unquoted, doubled quotes undone, empty -> NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def detect_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each file's line 1 is a header row."""
    first = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("__first"))
    joined = files.select("file_name").join(first, "file_name", "left")
    return joined.select("file_name", is_header_line(F.col("__first")).alias("has_header"))


def _clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return, with the quote state each ends
    in when begun outside quotes (__e0) and inside (__e1)."""
    text = F.regexp_replace("line", r"\r\z", "")
    return lines.select(
        "file_name", "line_no", text.alias("line"),
        F.floor(F.col("line_no") / F.lit(CHUNK_LINES)).alias("__chunk"),
    ).withColumns({
        "__e0": F.col("line").rlike(_LEFT_OPEN),
        "__e1": F.concat(F.lit('"'), F.col("line")).rlike(_LEFT_OPEN),
    })


def _states(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Quote state before each row when its group begins outside quotes (__p0) and inside (__p1).

    The last earlier row that sets the state decides, turned over by every
    row since then that turns it; without one, the group's beginning does.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("__e0") & ~F.col("__e1")).cast("int")
    df = df.withColumns({"__turns": F.sum(turns).over(upto), "__before": F.coalesce(F.sum(turns).over(before), F.lit(0))})
    sets = F.when(F.col("__e0") == F.col("__e1"), F.struct(F.col("__e0").alias("state"), F.col("__turns").alias("turns")))
    df = df.withColumn("__set", F.last(sets, ignorenulls=True).over(before))
    turned = (F.col("__before") - F.coalesce(F.col("__set.turns"), F.lit(0))) % 2 == 1
    return df.withColumns({
        "__p0": F.coalesce(F.col("__set.state"), F.lit(False)) != turned,
        "__p1": F.coalesce(F.col("__set.state"), F.lit(True)) != turned,
    }).drop("__turns", "__before", "__set")


def number_lines(lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_as_is) -> tuple[DataFrame, DataFrame]:
    """Tell for every physical line which CSV record it belongs to.

    Returns (numbered, ends): numbered has record_index, counting every record
    of the file from 1 (a header included, empty lines outside quotes
    skipped), and whether the line begins and ends inside quotes; ends is
    (file_name, quotes_balanced, last_record), quotes_balanced false when the
    last record's quote is never closed (such files fail).

    One ordered pass over each (file, chunk) computes, for both possible
    states at the chunk's start (inside quotes or not), whether each line
    starts inside quotes and how many records have started so far. A small
    table with one row per chunk then fixes each chunk's real starting state
    from the chunks before it, and each line takes the matching figures.
    `keep` may persist the line-level pass, which is read twice.
    """
    in_chunk = Window.partitionBy("file_name", "__chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nonempty = F.col("line") != ""
    local = _states(_clean_lines(lines), ["file_name", "__chunk"], "line_no").withColumns({
        "__s0": (~F.col("__p0") & nonempty).cast("int"),
        "__s1": (~F.col("__p1") & nonempty).cast("int"),
    }).withColumns({
        "__c0": F.sum("__s0").over(upto),
        "__c1": F.sum("__s1").over(upto),
    })
    local = keep(local)

    def after(before: str) -> Column:
        return F.when(F.col(before), F.col("__e1")).otherwise(F.col("__e0"))

    chunks = local.groupBy("file_name", "__chunk").agg(
        F.max_by(after("__p0"), "line_no").alias("__e0"), F.max_by(after("__p1"), "line_no").alias("__e1"),
        F.sum("__s0").alias("__n0"), F.sum("__s1").alias("__n1"),
    )
    earlier = Window.partitionBy("file_name").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = _states(chunks, ["file_name"], "__chunk").withColumn("__inside", F.col("__p0"))
    chunks = chunks.withColumn("__n", F.when(F.col("__inside"), F.col("__n1")).otherwise(F.col("__n0")))
    chunks = chunks.withColumn("__starts_before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    ends = chunks.groupBy("file_name").agg(
        (~F.max_by(after("__inside"), "__chunk")).alias("quotes_balanced"), F.sum("__n").alias("last_record"))

    joined = local.join(chunks.select("file_name", "__chunk", "__inside", "__starts_before"), ["file_name", "__chunk"])
    open_before = F.when(F.col("__inside"), F.col("__p1")).otherwise(F.col("__p0"))
    indexed = joined.withColumn("__open_before", open_before).select(
        "file_name", "line_no", "line", "__open_before", after("__open_before").alias("__open_after"),
        (F.col("__starts_before") + F.when(F.col("__inside"), F.col("__c1")).otherwise(F.col("__c0"))).alias("record_index"),
    ).where(nonempty | F.col("__open_before"))
    return indexed, ends


def assemble_records(numbered: DataFrame, ends: DataFrame) -> DataFrame:
    """The text of every closed CSV record: file_name, record_index, record.

    A record whose quote is never closed may be the whole rest of a file, so
    it isn't gathered into one text; see `unclosed_lines`.
    """
    single = numbered.where(~F.col("__open_before") & ~F.col("__open_after")).select(
        "file_name", "record_index", F.col("line").alias("record")
    )
    multi = numbered.where(F.col("__open_before") | F.col("__open_after")).join(ends, "file_name")
    spanning = multi.where("quotes_balanced OR record_index < last_record").groupBy("file_name", "record_index").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts")
    )
    spanning = spanning.select(
        "file_name", "record_index", F.array_join(F.transform("__parts", lambda p: p["line"]), "\n").alias("record")
    )
    return single.unionByName(spanning)


def unclosed_lines(numbered: DataFrame, ends: DataFrame) -> DataFrame:
    """Lines of the records whose quote is never closed, each with the number of commas outside quotes."""
    closed = F.concat(F.when(F.col("__open_before"), '"').otherwise(""), F.col("line"), F.when(F.col("__open_after"), '"').otherwise(""))
    last = ends.where("NOT quotes_balanced").select("file_name", F.col("last_record").alias("record_index"))
    return numbered.join(last, ["file_name", "record_index"]).select(
        "file_name", "record_index", "line_no", (F.size(split_fields(closed)) - 1).alias("commas"))


def classify_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per inbox file: candidate flag, entity, batch date and header test."""
    headers = detect_headers(files, lines)
    return files.select(
        "file_name",
        is_csv_candidate(F.col("file_name")).alias("candidate"),
        route_file_type(F.col("file_name")).alias("entity"),
        extract_batch_date(F.col("file_name")).alias("batch_date"),
    ).join(headers, "file_name", "left")


class InboxRecords(NamedTuple):
    """Everything known of an inbox before its failing files are told apart.

    files: every candidate file; routed: the routed ones with layout, counts
    and whether they fail; data: their closed data records, split into fields;
    lines: the record each line belongs to; unclosed: see `unclosed_lines`.
    """

    files: DataFrame
    routed: DataFrame
    data: DataFrame
    lines: DataFrame
    unclosed: DataFrame


def parse_inbox(
    files: DataFrame, lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_as_is
) -> tuple[DataFrame, DataFrame]:
    """Parse every candidate routed file of the inbox.

    Returns (records, outcomes). records: one row per data record of every
    file that does not fail, with file_name, entity, record_no and the nine
    business fields as text (the other entity's fields NULL). outcomes: one
    row per candidate file with entity, status (loaded, failed, skipped),
    rows_loaded (NULL unless loaded), batch_date, has_header, layout width
    and whether the layout carries source_id. `keep` may persist the
    intermediates read more than once (see Materializer); by default the
    result is one lazy plan.
    """
    read = read_records(files, lines, keep)
    parsed = bind_fields(read.data, read.routed.where(~F.col("__failed")))
    skipped = read.files.where(F.col("entity").isNull()).select(
        "file_name", "entity", F.lit("skipped").alias("status"), F.lit(None).cast("long").alias("rows_loaded"),
        "batch_date", "has_header", F.lit(None).cast("int").alias("width"),
        F.lit(False).alias("source_id_layout"),
    )
    routed_out = read.routed.join(read.files.select("file_name", "batch_date"), "file_name").select(
        "file_name", "entity",
        F.when(F.col("__failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        F.when(~F.col("__failed"), F.coalesce(F.col("__records"), F.lit(0)).cast("long")).alias("rows_loaded"),
        "batch_date", "has_header", "width", "source_id_layout",
    )
    return parsed, routed_out.unionByName(skipped)


def read_records(files: DataFrame, lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_as_is) -> InboxRecords:
    """Split every candidate routed file into records and find each file's layout."""
    info = keep(classify_files(files, lines).where("candidate"))
    routed = info.where(F.col("entity").isNotNull()).select("file_name", "entity", "has_header")
    routed_lines = lines.join(routed.select("file_name"), "file_name", "left_semi")
    numbered, ends = number_lines(routed_lines, keep)
    unclosed = unclosed_lines(numbered, ends)
    records = keep(assemble_records(numbered, ends).withColumn("__fields", split_fields(F.col("record"))).join(routed, "file_name"))

    header_off = F.when(F.col("has_header"), F.lit(1)).otherwise(F.lit(0))
    records = records.withColumn("record_no", F.col("record_index") - header_off)
    header_names = records.where(F.col("has_header") & (F.col("record_index") == 1)).select(
        "file_name",
        F.transform("__fields", lambda f: F.lower(F.regexp_replace(f, r"^ +| +$|\r", ""))).alias("__names"),
    )
    data = records.where(F.col("record_no") >= 1)
    stats = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("__records"),
        F.max(F.size("__fields")).alias("__max_fields"),
        F.min_by(F.size("__fields"), F.col("record_no")).alias("__first_fields"),
    )
    per_file = (
        routed.join(stats, "file_name", "left")
        .join(header_names, "file_name", "left")
        .join(ends, "file_name", "left")
    )
    width = (
        F.when(F.col("has_header"), F.size("__names"))
        .when(F.col("entity") == "stores", F.lit(3))
        .when(F.col("__first_fields") == 7, F.lit(7))
        .otherwise(F.lit(6))
    )
    per_file = per_file.withColumn("width", width).withColumn(
        "source_id_layout",
        F.when(F.col("has_header"), F.coalesce(F.array_contains("__names", "source_id"), F.lit(False)))
        .otherwise((F.col("entity") == "sales") & (F.col("width") == 7)),
    )
    failed = (
        F.coalesce(F.col("__max_fields"), F.lit(0)) > F.col("width")
    ) | ~F.coalesce(F.col("quotes_balanced"), F.lit(True))
    per_file = per_file.withColumn("__failed", failed)

    return InboxRecords(info, per_file, data, numbered, unclosed)


def bind_fields(data: DataFrame, routed: DataFrame) -> DataFrame:
    """Data records of the given files with their fields bound to columns, as text."""

    def bound(column: str) -> Column:
        by_name = F.array_position(F.col("__names"), column).cast("int")
        by_layout = F.lit(None).cast("int")
        for (entity, w), positions in HEADERLESS_POSITIONS.items():
            if column in positions:
                by_layout = F.when(
                    (F.col("entity") == entity) & (F.col("width") == w), F.lit(positions[column])
                ).otherwise(by_layout)
        pos = F.when(F.col("has_header"), by_name).otherwise(by_layout)
        allowed = F.lit(False)
        for entity, names in ENTITY_FIELDS.items():
            if column in names:
                allowed = allowed | (F.col("entity") == entity)
        return F.when(allowed & (pos > 0), F.get(F.col("__fields"), pos - 1)).alias(column)

    return data.join(routed.select("file_name", "width", "__names"), "file_name").select(
        "file_name", "entity", F.col("record_no").cast("long").alias("record_no"), *[bound(c) for c in ALL_FIELDS]
    )


def header_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Header fields of every candidate routed file with a header, and the raw column each binds to."""
    info = classify_files(files, lines).where(
        F.col("candidate") & F.col("entity").isNotNull() & F.col("has_header")
    )
    first = lines.where(F.col("line_no") == 1).join(info.select("file_name", "entity"), "file_name")
    exploded = first.select(
        "file_name", "entity", F.posexplode(split_fields(F.regexp_replace("line", r"\r\z", ""))).alias("__pos", "__name")
    )
    name = F.lower(F.regexp_replace(F.coalesce(F.col("__name"), F.lit("")), r"^ +| +$|\r", ""))
    out = exploded.select("file_name", "entity", (F.col("__pos") + 1).cast("int").alias("position"), name.alias("column_name"))
    bound = F.lit(None).cast("string")
    for entity, names in ENTITY_FIELDS.items():
        bound = F.when((F.col("entity") == entity) & F.col("column_name").isin(*names), F.col("column_name")).otherwise(bound)
    return out.select("file_name", "position", "column_name", bound.alias("bound_to"))
