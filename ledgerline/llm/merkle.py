"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line of the text. Sections are runs of paragraphs that end where a
paragraph's digest says so, so an inserted paragraph changes one section and not all that
follow. The root, a SHA-256 over the sections' digests, tests equality. Below it the
fingerprint lists the sections, so that only the differing ones need a closer look, and
short digests of each paragraph's runs of three words, which locate edits there and measure
how much two documents share.

    <root, 64 hex digits>:<sections>:<6 hex digits per run of words, paragraphs ended by a dot>

A section is given as 8 hex digits and its number of paragraphs; dots stand between sections.

Everything is built-in SQL functions. A NULL text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Up to three words of one line with the space around them; a longer word counts as several.
RUN = r"[^\S\n]*+(?:\S{1,32}+[^\S\n]*+){1,3}+\n?|\s*?\n"
ROWS_PER_RANGE = 20_000
MOST_RANGES = 2_000


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.array_join(F.transform(F.split(text, "\n"), F.md5), ",")
    # A digest that ends in 0, 4, 8 or c, a quarter of them, ends a section.
    sections = F.transform(F.split(paragraphs, "(?<=[048c]),"), lambda s: F.concat(F.md5(s), F.floor((F.length(s) + 1) / 33).cast("string")))
    runs = F.transform(
        F.regexp_extract_all(text, F.lit(RUN), F.lit(0)),
        lambda run: F.concat(F.left(F.md5(F.trim(F.rtrim(F.replace(run, F.lit("\n"), F.lit(""))))), F.lit(6)), F.when(F.endswith(run, F.lit("\n")), ".").otherwise("")),
    )
    # The list keeps 8 digits of each digest. A lambda's argument is computed once, however often it is used.
    tree = F.transform(
        F.array(sections),
        lambda found: F.concat_ws(":", F.sha2(F.array_join(found, "."), 256), F.array_join(F.transform(found, lambda s: F.substring(s, 25, 50)), ".")),
    )
    return F.concat_ws(":", tree[0], F.array_join(runs, ""))


def _level(print_: Column, level: int) -> Column:
    """The root (1), the sections (2) or the runs of words (3) of a fingerprint."""
    return F.split_part(print_, F.lit(":"), F.lit(level))


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_level(print_, 3), F.lit("[0-9a-f]{6}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: the part of the larger one's distinct
    runs of words that the other one has too. Equal roots give 1."""
    left, right = _leaves(a), _leaves(b)
    shared = F.size(F.array_intersect(left, right)) / F.greatest(F.size(left), F.size(right), F.lit(1))
    return F.when(F.left(a, F.lit(64)) == F.left(b, F.lit(64)), 1.0).otherwise(shared)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The numbers, from 0, of the paragraphs of `new` that `old` does not have.

    Only sections that `old` lacks are searched; equal fingerprints have none.
    """
    known, sections = (F.split(_level(p, 2), r"\.") for p in (old, new))
    before, after = (F.split(_level(p, 3), r"\.") for p in (old, new))
    differs = F.flatten(F.transform(sections, lambda s: F.array_repeat(~F.array_contains(known, s), F.substring(s, 9, 10).cast("int"))))
    numbered = F.transform(after, lambda paragraph, i: F.when(F.get(differs, i) & ~F.array_contains(before, paragraph), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: the values of the document with the next larger doc_id.

    The last document is followed by the first. Rows with equal doc_id follow each other
    in order of `columns`; a NULL doc_id comes last. Documents are sorted in ranges of
    doc_id; the first one of each range is also sent to the range before it.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1))
    count, first = docs.agg(F.count("*"), F.min(place)).first()
    least = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = int(min(MOST_RANGES, max(least, count // ROWS_PER_RANGE)))
    cuts = docs.agg(F.percentile_approx(place, [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = sorted(set(cuts or []) - {first})
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda bound: bound <= F.col("place")))
    # Guests are the first of their range and come after all others of the range before.
    before = F.when(F.col("place") == first, F.lit(len(cuts))).when(F.array_contains(bounds, F.col("place")), F.col("own") - 1)
    homes = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), F.col("own").alias("range")), F.when(before.isNotNull(), F.struct(F.lit(True).alias("guest"), before.alias("range")))))
    rows = docs.withColumn("place", place).withColumn("own", own).withColumn("home", F.explode(homes))
    rows = rows.select(*docs.columns, "place", F.col("home.guest").alias("guest"), F.col("home.range").alias("range"))
    order = Window.partitionBy("range").orderBy("guest", "place", *columns)
    return rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not guest").drop("place", "guest", "range")


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document in `folder`, and again after its last quarter was replaced.

    The replacement is the beginning of the next document, as many characters or all it
    has. near_edited and near_next tell how alike a document is to its edited version and to
    the next document.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", fingerprint(F.col("text")))
    chars = F.char_length("text")
    quarter = F.floor(chars / 4).cast("int")
    edited = F.concat(F.left("text", chars - quarter), F.left("next_text", quarter))
    rows = with_next(docs, ["text", "print"]).withColumn("edited", edited).withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
