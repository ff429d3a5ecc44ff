"""Remove boilerplate lines: lines that many different sites carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.columns import NOT_SPACES, let, row_key
from tapewatch.llm.components import connected_components
from tapewatch.session import cut_lineage
from tapewatch.tables import table_path

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: Relative error of the site sketches; estimates within four errors of the bound are counted exactly.
ERROR = 0.05


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: key, site and number of such lines of its document, its number among them, place and hash."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("place"), F.when(line.rlike(NOT_SPACES), F.xxhash64(F.trim(line))).alias("line"))), lambda x: x["line"].isNotNull())
    return (docs.select(row_key().alias("row_key"), F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("site"), lines.alias("lines"))
            .select("row_key", "site", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("number", "own"))
            .select("row_key", "site", "n_lines", "number", "own.place", "own.line"))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, error: float = ERROR) -> DataFrame:
    """Hashes of the lines on ``min_sites`` different sites or more.

    A HyperLogLog sketch of the sites of each line merges in the aggregation. Only
    lines whose estimate is near the bound are counted exactly. Rows without a
    source count for no site.
    """
    lines = document_lines(docs).select("line", "site")
    margin = 4 * error * min_sites
    spread = cut_lineage(lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("sites"))
                         .where(F.col("sites") >= min_sites - margin))
    near = spread.where(F.col("sites") < min_sites + margin)
    exact = (lines.join(near.select("line"), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") >= min_sites + margin).select("line").union(exact.select("line"))


def neighbouring_lines(docs: DataFrame, widespread: DataFrame) -> DataFrame:
    """Each place of a widespread line, with the widespread line that follows and whether text of the page's own is next to it."""
    held = (document_lines(docs).join(widespread, "line", "left_semi").groupBy("row_key", "n_lines")
            .agg(F.array_sort(F.collect_set(F.struct("number", "place", "line"))).alias("held")))

    def beside(x: Column, i: Column) -> Column:
        before, after = F.get("held", i - 1), F.get("held", i + 1)
        follows = after["number"].eqNullSafe(x["number"] + 1)
        own = (((x["number"] > 0) & ~before["number"].eqNullSafe(x["number"] - 1))
               | ((x["number"] < F.col("n_lines") - 1) & ~follows))
        return F.struct(x["place"].alias("place"), x["line"].alias("line"),
                        F.when(follows, after["line"]).alias("next"), own.alias("beside_own"))

    return held.select("row_key", F.inline(F.transform("held", beside)))


def boilerplate_lines(places: DataFrame) -> DataFrame:
    """Widespread lines but for those of copied documents.

    Lines that follow each other in most of their places are one passage. Boilerplate
    is set beside the text of a page; a passage of which no line mostly stands next to
    such text is a document that many sites copied.
    """
    lines = cut_lineage(places.groupBy("line").agg(F.count("*").alias("places"), F.count_if("beside_own").alias("own")))
    pairs = places.where("next is not null").groupBy("line", "next").count()
    for side in ("line", "next"):
        pairs = pairs.join(lines.select(F.col("line").alias(side), F.col("places").alias(f"places_of_{side}")), side)
    passages = connected_components(
        pairs.where("2 * count > greatest(places_of_line, places_of_next)").select(F.col("line").alias("a"), F.col("next").alias("b")))
    rooted = cut_lineage(lines.join(passages.withColumnRenamed("node", "line"), "line", "left")
                         .select("line", F.coalesce("root", "line").alias("root"), (2 * F.col("own") > F.col("places")).alias("beside_own")))
    return rooted.join(rooted.where("beside_own").select("root").distinct(), "root", "left_semi").select("line")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Drop boilerplate lines from every document, keeping all rows, columns and other lines.

    ``docs`` needs doc_id, text and source. Lines of documents that many sites copied
    stay, and so does a text that would have no word left. Null texts stay null,
    repeated rows are treated alike. Returns the columns of ``docs`` with the new
    text; n_chars, where present, follows it.
    """
    places = cut_lineage(neighbouring_lines(docs, cut_lineage(widespread_lines(docs, min_sites))))
    found = (places.join(boilerplate_lines(places), "line", "left_semi")
             .groupBy("row_key").agg(F.collect_set("place").alias("places")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("row_key"))
    text = F.col("doc.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("places", i)), "\n")
    cleaned = F.when(F.col("places").isNull(), text).otherwise(
        let(kept, lambda left: F.when(left.rlike(NOT_SPACES), left).otherwise(text)))
    joined = keyed.join(found, "row_key", "left").withColumn("cleaned", cleaned)
    changed = {"text": F.col("cleaned"), "n_chars": F.char_length("cleaned").cast("long")}
    return joined.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def run_remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten sites or more share."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_boilerplate(docs)
