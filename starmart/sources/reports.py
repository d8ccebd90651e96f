"""Semi-structured population reports, read as numbered text lines and parsed with Spark.

Line numbers come from the file split each line was read in: per (file, split) a line
count, then running offsets over the splits of a file, so no single task ever has to see a
whole file and the numbering is the same whatever the split size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions.text import area_label, is_plain_number, plain_number, strip


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``(file, line_no, line)``; ``file`` is
    the base name and ``line_no`` the zero-based position within that file."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per file split: bounded by input size / split size.
    numbered = raw.join(F.broadcast(offsets), ["_path", "_block"])
    return numbered.select(
        "file",
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias("line_no"),
        "line",
    )


def header_line(lines: DataFrame, markers: list[str]) -> DataFrame:
    """Per file, the first line number containing every marker (case-sensitive)."""
    cond = None
    for m in markers:
        c = F.col("line").contains(m)
        cond = c if cond is None else cond & c
    return lines.filter(cond).groupBy("file").agg(F.min("line_no").alias("_header_no"))


def extract_after_header(
    lines: DataFrame,
    markers: list[str] = C.LGA_HEADER_MARKERS,
    file: str | None = C.LGA_REPORT_FILE,
) -> DataFrame:
    """Rows of ``code,name,population`` after the header line of the LGA report.

    Each later line is split as CSV with double-quote quoting; it is kept when code and
    name are non-empty after trimming and the population field is a plain number. No
    header gives an empty result.
    """
    if file is not None:
        lines = lines.filter(F.col("file") == file)
    head = header_line(lines, markers)
    # One row per report file.
    body = lines.join(F.broadcast(head), "file").filter(F.col("line_no") > F.col("_header_no"))
    fields = F.from_csv(
        F.col("line"),
        "f1 STRING, f2 STRING, f3 STRING",
        {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"},
    )
    parsed = body.select("line_no", fields.alias("f"))
    code, name, pop = strip(F.col("f.f1")), strip(F.col("f.f2")), F.col("f.f3")
    kept = parsed.filter(
        F.coalesce(code != "", F.lit(False)) & F.coalesce(name != "", F.lit(False)) & is_plain_number(pop)
    )
    return kept.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        code.alias("lga_code"),
        F.regexp_replace(name, '"', "").alias("lga_name"),
        plain_number(pop).alias("lga_population"),
    )


def extract_blocks(
    lines: DataFrame,
    anchors: list[str] = C.STATES,
    categories: list[str] = C.REMOTENESS_CATEGORIES,
    span: int = 10,
    anchor_word: str = "Australia",
    file: str | None = C.REMOTENESS_REPORT_FILE,
    value_field: int | None = None,
) -> DataFrame:
    """Per-state category figures from a report of anchored blocks, following literal rules.

    A line anchors the first state (in ``anchors`` order) it contains when it also contains
    ``anchor_word``; each state's anchor is its last such line. For every category, the
    first line among the anchor and the next ``span - 1`` lines that contains the category
    text gives the figure: its first comma field that is a plain number (or field
    ``value_field``, one-based, when given). No such field means no row.
    """
    if file is not None:
        lines = lines.filter(F.col("file") == file)
    first_state = F.coalesce(*[F.when(F.col("line").contains(s), F.lit(s)) for s in anchors])
    state_order = F.array_position(F.array(*[F.lit(s) for s in anchors]), first_state)
    anchors_df = (
        lines.filter(F.col("line").contains(anchor_word))
        .select("file", "line_no", first_state.alias("state"), state_order.alias("state_order"))
        .filter(F.col("state").isNotNull())
        .groupBy("file", "state", "state_order")
        .agg(F.max("line_no").alias("anchor_no"))
    )
    near = anchors_df.select(
        "file", "state", "state_order", F.explode(F.sequence(F.col("anchor_no"), F.col("anchor_no") + span - 1)).alias("line_no")
    )
    block = near.join(lines.select("file", "line_no", "line"), ["file", "line_no"])
    cats = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(c).alias("name")) for i, c in enumerate(categories)])
    hits = block.select("state", "state_order", "line_no", "line", F.explode(cats).alias("cat")).filter(
        F.col("line").contains(F.col("cat.name"))
    )
    first_hit = hits.groupBy("state", "state_order", F.col("cat.pos").alias("category_order"), F.col("cat.name").alias("remoteness_category")).agg(
        F.min_by("line", "line_no").alias("line")
    )
    parts = F.split(F.col("line"), ",")
    if value_field is None:
        figure = F.get(F.filter(parts, lambda p: is_plain_number(p)), 0)
    else:
        figure = F.when(is_plain_number(F.get(parts, value_field - 1)), F.get(parts, value_field - 1))
    out = first_hit.select(
        "state",
        "remoteness_category",
        area_label(F.col("remoteness_category"), F.col("state")).alias("remoteness_area"),
        plain_number(figure).alias("population"),
        "state_order",
        "category_order",
    ).filter(F.col("population").isNotNull())
    return out


def lga_report(lines: DataFrame) -> DataFrame:
    """The LGA population lookup: ``line_no, lga_code, lga_name, lga_population``."""
    return extract_after_header(lines)


def remoteness_report(lines: DataFrame) -> DataFrame:
    """The remoteness population lookup with its state and category order columns."""
    return extract_blocks(lines)
