"""Parallel record boundary detection for large CSV files with multiline fields.

A line starts a record unless it starts inside a quoted field. A task cannot know the initial quote state, so it
evaluates each line for both states. A line either preserves or toggles the state, following its quote parity, or
resets it to a fixed value, which an unmatched quote such as in ``5" disk`` can cause. The state is therefore the parity
of the toggles since the last reset. A prefix sum over a file's blocks identifies those that start inside a field, and
their leading lines are reassigned to the block where that record started. Only built-in functions are used, and the
text is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealflow.sources.scratch import materialize

# The character that Spark's ``from_csv`` treats as the record terminator.
END_OF_RECORD = "\uffff"

# A quote opens a field only as its first character. Anything after the closing quote is literal up to the next comma.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:{_OPEN_FIELD}")?+(?!")'
_FIELD = rf"{_QUOTED_PART}[^,]*+"
_FIELD_WITHOUT_BARE_CR = rf"{_QUOTED_PART}[^,\r]*+"


def ends_in_quoted_field(line: Column) -> Column:
    """Return whether a record that starts with ``line`` continues on the next line."""
    return line.contains('"') & line.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")


def assemble_records(lines_df: DataFrame, allow_crlf: bool) -> DataFrame | None:
    """Assemble LF-delimited text lines into CSV records, returning the columns ``record`` and ``is_header``.

    Spark's ``from_csv`` would stop at U+FFFF or at an unquoted carriage return. Returns ``None`` if any file
    contains either, or has an empty first line.
    """
    annotated_df = materialize(_annotate_lines(lines_df, allow_crlf))
    blocks_df = materialize(_compute_block_states(annotated_df))
    is_continuation = F.col("opens_inside") & (
        F.isnull("first_close") | (F.col("line_no") <= F.col("first_close"))
    )
    owner = F.when(is_continuation, F.col("previous_owner")).otherwise(
        F.col("first_line")
    )
    assigned_df = annotated_df.join(blocks_df, ["file", "block"]).withColumns(
        {"owner": owner, "is_header": _is_first_line()}
    )
    # Reuse the scan's even block distribution. Hash partitioning would give some tasks several blocks and others none.
    num_partitions = (
        blocks_df.agg(F.max(_extract_partition_id("first_line"))).first()[0] + 1
    )
    shuffled_df = assigned_df.withColumn(
        "task", _extract_partition_id("owner")
    ).repartitionById(num_partitions, "task")
    window = Window.partitionBy("task", "owner").orderBy("block", "line_no")
    state_df = _with_quote_state(shuffled_df, "inside", window)

    def all_valid(df: DataFrame, is_valid: Column) -> bool:
        return (
            df.filter(~is_valid | (F.col("is_header") & F.col("is_blank"))).count() == 0
        )

    # Fast path: usually every line is valid in both quote states, which can be checked without sorting.
    inside = F.col("fits_inside")
    outside = F.col("fits_outside")
    if not (
        all_valid(assigned_df, inside & outside)
        or all_valid(state_df, F.when(F.col("inside"), inside).otherwise(outside))
    ):
        return None

    numbered_df = state_df.withColumn(
        "record_no", F.count_if(~F.col("inside")).over(window)
    )
    # In files with CRLF line endings, Spark also normalizes CRLF to LF inside fields.
    line = (
        F.when(F.col("uses_crlf"), F.regexp_replace("line", r"\r\z", ""))
        .otherwise(F.col("line"))
        .alias("line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", line)))[
        "line"
    ]
    by_record = numbered_df.filter(F.col("inside") | ~F.col("is_blank")).groupBy(
        "record_no", "task", "owner"
    )
    return by_record.agg(
        F.array_join(sorted_lines, "\n").alias("record"),
        F.bool_or("is_header").alias("is_header"),
    )


def _annotate_lines(lines_df: DataFrame, allow_crlf: bool) -> DataFrame:
    """Annotate each line with its position, its quote state transition and its validity in each initial state."""
    line = F.col("value")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    record_pattern = (
        rf"\A{_FIELD_WITHOUT_BARE_CR}(?:,{_FIELD_WITHOUT_BARE_CR})*+"
        + r"\r?" * allow_crlf
        + r"\z"
    )

    def is_valid(prefix: str, ends_inside: Column) -> Column:
        balanced_line = F.concat(
            F.lit(prefix), line, F.when(ends_inside, '"').otherwise("")
        )
        return ~line.contains(END_OF_RECORD) & (
            ~line.contains("\r") | balanced_line.rlike(record_pattern)
        )

    end_states = {
        "opens": ends_in_quoted_field(line),
        "stays_open": ends_in_quoted_field(F.concat(F.lit('"'), line)),
    }
    return lines_df.withColumns(end_states).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        line.isin("", "\r").alias("is_blank"),
        line.endswith("\r").alias("ends_in_cr"),
        opens.cast("int").alias("flips"),
        (opens == stays_open).alias("resets"),
        (~stays_open).alias("closes"),
        is_valid("", opens).alias("fits_outside"),
        is_valid('"', stays_open).alias("fits_inside"),
    )


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``opens_inside``) and the last preceding block that starts a record.

    The preceding block is identified by its first line number, which is unique across files.
    """
    block_keys = ["file", "block"]
    line_no = F.col("line_no")
    resets_df = (
        lines_df.filter("resets")
        .groupBy(*block_keys)
        .agg(F.max(line_no).alias("last_reset"))
    )
    totals_df = (
        lines_df.join(resets_df, block_keys, "left")
        .groupBy(*block_keys)
        .agg(
            F.sum(
                F.when(line_no < F.col("last_reset"), 0).otherwise(F.col("flips"))
            ).alias("flips"),
            F.bool_or("resets").alias("resets"),
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
            F.min(F.when(F.col("closes"), line_no)).alias("first_close"),
            F.min_by("ends_in_cr", line_no).alias("uses_crlf"),
        )
    )
    window = Window.partitionBy("file").orderBy("block")
    begins_record = ~F.col("opens_inside") | (F.col("first_close") < F.col("last_line"))
    previous_owner = F.max(F.when(begins_record, F.col("first_line"))).over(
        _preceding_rows_window(window)
    )
    state_df = _with_quote_state(totals_df, "opens_inside", window)
    return state_df.withColumns(
        {
            "previous_owner": previous_owner,
            "uses_crlf": F.first("uses_crlf").over(window),
        }
    )


def _with_quote_state(df: DataFrame, output_col: str, window: WindowSpec) -> DataFrame:
    """Replace ``flips`` and ``resets`` with a flag for whether each line or block starts inside a quoted field."""
    flips_before = F.col("flips_before")
    sums_df = df.withColumn(
        "flips_before",
        F.coalesce(F.sum("flips").over(_preceding_rows_window(window)), F.lit(0)),
    )
    offset = F.coalesce(
        F.max(F.when(F.col("resets"), flips_before)).over(
            _preceding_rows_window(window)
        ),
        F.lit(0),
    )
    return sums_df.withColumn(output_col, (flips_before - offset) % 2 == 1).drop(
        "flips", "resets", "flips_before"
    )


def _extract_partition_id(line_no_col: str) -> Column:
    """Extract the scan partition ID from the upper 31 bits of a ``monotonically_increasing_id`` line number."""
    return F.shiftright(line_no_col, 33).cast("int")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_first_line() -> Column:
    return (F.col("block") == 0) & (F.col("line_no") == F.col("first_line"))
