"""Near-duplicate documents by bottom-k sketches.

One hash function gives every document its set of word shingles; the smallest
values are its sketch. Inverted lists of the rarest sketch values yield candidate
pairs, the sketch of the union estimates their similarity, and likely pairs are
confirmed on the full sets. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.columns import row_key
from tapewatch.llm.components import contracted_components
from tapewatch.llm.words import LOWER, SPACED, Words, grams, mix, signed, texts, words
from tapewatch.session import cut_lineage, ship_package
from tapewatch.tables import table_path

SHINGLE = 5
#: Percent of the union that two documents must share, unless the caller sets another bound.
PERCENT = 85
SKETCH = 32
#: Lists with up to this many pairs a member are paired in full; members of others are told apart by how they differ from a hub.
PAIRS = 20
#: Members of a hub, about, that tell which differences are frequent.
OBSERVED = 50
#: Members of a list that one task compares with as many others on their full sets.
BLOCK = 100


def shingle_sets(found: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    hashes, _ = grams(found, SHINGLE)
    for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if last - first >= SHINGLE:
            yield np.unique(hashes[first : last - SHINGLE + 1])
        elif last > first:
            short = Words(np.array([0, last - first]), *(x[first:last] for x in found[1:]))
            yield mix(grams(short, last - first)[0] + np.uint64(last - first))
        else:
            yield hashes[:0]


def scan_sets(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Size, identity and sketch of every document's shingle set; with ``whole``, the full set as the sketch."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts(batch.column(batch.num_columns - 1)):
                sizes, names, kept = [], [], []
                for found in shingle_sets(words(LOWER[data], offsets, SPACED)):
                    sizes.append(len(found))
                    names.append(int(signed(mix(mix(found).sum(keepdims=True) + np.uint64(len(found))))[0]))
                    kept.append(signed(found if whole else found[:SKETCH]))
                own = batch.slice(at, len(sizes))
                ends = np.cumsum([0, *map(len, kept)])
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept)))],
                    names=[*batch.schema.names[:-1], "n_shingles", "set_id", "sketch"])

    frame = docs.select(*[c for c in docs.columns if c != "text"], "text")
    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema.fields[:-1])
    return frame.mapInArrow(scan, f"{own}n_shingles bigint, set_id bigint, sketch array<bigint>")


def rarest(values: DataFrame, owner: list[str], length: Column) -> DataFrame:
    """The rarest ``length`` values of each owner, without those that nobody shares.

    ``values`` has value and count, the number of its owners.
    """
    order = Window.partitionBy(*owner).orderBy("count", "value")
    return (values.withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= length) & (F.col("count") > 1)))


def shared_values(percent: int) -> int:
    """Sketch values that sets this similar share, but for at most two pairs in 100,000."""
    p, missed = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        missed += comb(SKETCH, shared) * p**shared * (1 - p) ** (SKETCH - shared)
        if missed > 2e-5:
            return max(shared, 1)
    return SKETCH


def sketch_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (list, set_id, central, own) of the rarest sketch values.

    Similar sketches share at least ``shared_values`` values, so they also share one
    among the rarest values of each that leave fewer than that many over.
    """
    values = sets.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    values = values.join(values.groupBy("value").count(), "value")
    needed = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(shared_values(percent)))
    length = F.least("n_shingles", F.lit(SKETCH)) - needed + 1
    central = F.sum("count").over(Window.partitionBy("set_id"))
    return rarest(values, ["set_id"], length).select(
        F.col("value").alias("list"), "set_id", central.alias("central"),
        F.struct(F.col("n_shingles").alias("n"), F.lit(False).alias("linked")).alias("own"))


def sizes_fit(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar."""
    return 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])


def one_hub(stars: DataFrame) -> DataFrame:
    """Members and hub, with one hub for all lists that have members in common: the most frequent one."""
    roots = cut_lineage(contracted_components(stars.toDF("a", "b")))
    rooted = (stars.join(roots.withColumnRenamed("node", "hub"), "hub", "left")
              .withColumn("root", F.coalesce("root", "hub")))
    hubs = rooted.groupBy("root", "hub").count().groupBy("root").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    members = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "root")
    return cut_lineage(members.join(hubs, "root").where("set_id <> hub").select("set_id", "hub"))


def compare_with_hub(stars: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Sizes of each member and its hub, how many values only one of both has, and the first of these.

    Two similar sets have all but a few of these differences in common. So each
    shares one of its first, in any fixed order, as soon as there is one more of
    them than it can have for itself. Values that are frequent among some of the
    hub's members come last, which keeps lists short and changes nothing else.
    """
    both = with_both(stars.select(F.col("set_id").alias("a"), F.col("hub").alias("b")), full)
    compared = cut_lineage(both.select(
        F.col("a").alias("set_id"), F.col("b").alias("hub"), F.size("of_a").alias("n"), F.size("of_b").alias("n_hub"),
        F.array_sort(F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))).alias("differ")))
    step = F.ceil(F.col("count") / OBSERVED)
    some = compared.join(compared.groupBy("hub").count(), "hub").where(F.pmod(F.xxhash64("set_id"), step) == 0)
    frequent = (some.select("hub", F.explode("differ").alias("value")).groupBy("hub", "value").count().where("count > 1")
                .groupBy("hub").agg(F.array_sort(F.collect_list(F.struct("count", "value")))["value"].alias("frequent")))
    alone = (100 - percent) / (100 + percent) * (1 + 100 / percent)
    later = F.coalesce("frequent", F.expr("array()").cast("array<bigint>"))
    return cut_lineage(compared.join(frequent, "hub", "left").select(
        "set_id", "hub", "n", "n_hub", F.size("differ").alias("apart"),
        F.slice(F.concat(F.array_except("differ", later), F.array_intersect(later, "differ")),
                F.lit(1), (F.floor(F.col("n") * alone) + 1).cast("int")).alias("differ")))


def mark_linked(compared: DataFrame, links: DataFrame) -> DataFrame:
    """Add whether ``links`` connect a member to its hub, and how many members of the hub are still open."""
    roots = contracted_components(links)
    for side in ("set_id", "hub"):
        compared = (compared.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_of_{side}")), side, "left")
                    .withColumn(f"root_of_{side}", F.coalesce(f"root_of_{side}", side)))
    marked = cut_lineage(compared.withColumn("linked", F.col("root_of_set_id") == F.col("root_of_hub")))
    return marked.join(marked.groupBy("hub").agg(F.count_if(~F.col("linked")).alias("open")), "hub")


def difference_lists(marked: DataFrame) -> DataFrame:
    """Inverted lists, for each hub, of what its members have and it lacks, or the reverse.

    Two similar sets of which one is not similar to their hub meet in one of these lists.
    """
    return marked.select("set_id", "hub", "n", "apart", "linked", F.posexplode("differ").alias("place", "value")).select(
        F.xxhash64("hub", "value").alias("list"), "set_id", (-F.col("apart")).alias("central"),
        F.struct("n", "linked", "apart", (F.col("apart") - F.col("place")).alias("left")).alias("own"))


def differences_fit(a: Column, b: Column, percent: int) -> Column:
    """Whether the differences from this list's on suffice for two similar sets.

    What two sets differ in is what only one of them differs from the hub in, so
    their sizes tell how many differences similar sets have in common.
    """
    only_one = a["apart"] + b["apart"] - 2 * F.least(a["left"], b["left"])
    return (100 + percent) * only_one <= (100 - percent) * (a["n"] + b["n"])


def split_lists(lists: DataFrame, fit: Callable[[Column, Column, int], Column], percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that ``fit``, from lists with few open pairs a member; members and hub of the other lists.

    Members marked as linked are connected already, so a pair is open if one of its sides is not.
    """
    lists = cut_lineage(lists)
    sized = (lists.groupBy("list").agg(
        F.count("*").alias("members"), F.count_if(~F.col("own.linked")).alias("open"),
        F.max(F.struct("central", "set_id"))["set_id"].alias("hub"))
        .withColumn("pairs", F.expr("open - open * (open + 1) / 2 / members")).where("pairs > 0"))
    listed = lists.join(sized, "list")
    few = listed.where(F.col("pairs") <= PAIRS)
    a, b = (few.select(F.col("list").alias(f"list_{x}"), F.col("set_id").alias(x), F.col("own").alias(f"own_{x}"))
            for x in ("a", "b"))
    pairs = a.where("not own_a.linked").join(
        b, (F.col("list_a") == F.col("list_b")) & (F.col("own_b.linked") | (F.col("a") < F.col("b")))
        & fit(F.col("own_a"), F.col("own_b"), percent))
    stars = listed.where((F.col("pairs") > PAIRS) & (F.col("set_id") != F.col("hub"))).select("set_id", "hub")
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            cut_lineage(stars.distinct()))


def with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sketches of both sides of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("sketch").alias(f"of_{side}")), side)
    return pairs


def estimated_percent() -> Column:
    """Similarity of two sketched sets: the share of their union's sketch that both hold."""
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
    return 100 * F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), union)) / F.size(union)


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (with_both(pairs, full)
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def compare_blocks(stars: DataFrame, links: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each hub, itself included, that ``links`` does not connect yet.

    Members outside a hub's largest connected group are compared with all others on
    their full sets, block by block, so that many tasks share a long list.
    """
    ship_package(full.sparkSession)
    roots = contracted_components(links).withColumnRenamed("node", "set_id")
    members = cut_lineage(stars.union(stars.select("hub", "hub")).distinct().join(roots, "set_id", "left")
                          .withColumn("root", F.coalesce("root", "set_id")))
    groups = (members.groupBy("hub", "root").count().groupBy("hub")
              .agg(F.sum("count").alias("members"), F.max(F.struct("count", "root")).alias("largest"))
              .withColumn("open", F.col("members") - F.col("largest.count")).where("open > 0")
              .select("hub", F.col("largest.root").alias("largest"), F.ceil(F.col("open") / BLOCK).alias("rows"),
                      F.ceil(F.col("members") / BLOCK).alias("columns")))
    placed = (members.join(groups, "hub").withColumn("open", F.col("root") != F.col("largest"))
              .withColumn("salt", F.xxhash64("set_id")))
    row, column = F.pmod("salt", "rows"), F.pmod("salt", "columns")
    own = ["hub", "set_id", "root", "open"]
    left = placed.where("open").select(*own, F.lit(True).alias("left"), row.alias("row"),
                                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"))
    right = placed.select(*own, F.lit(False).alias("left"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), column.alias("column"))

    def compare(block: pa.Table) -> pa.Table:
        ids, roots, opened, first = (block[c].to_numpy() for c in ("set_id", "root", "open", "left"))
        sets = [np.asarray(x.values) for x in block["sketch"].combine_chunks()]
        sizes, roots, found = np.array([len(x) for x in sets]), roots.copy(), []
        for a in np.flatnonzero(first):
            fits = 100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])
            for b in np.flatnonzero(~first & fits & (~opened | (ids > ids[a]))):
                if roots[a] != roots[b]:
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                        found.append((ids[a], ids[b]))
                        roots[roots == roots[b]] = roots[a]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (left.union(right).join(full.select("set_id", "sketch"), "set_id")
            .groupBy("hub", "row", "column").applyInArrow(compare, "a bigint, b bigint"))


def similar_pairs(docs: DataFrame, scanned: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between different shingle sets, enough to connect all that are similar."""
    sets = cut_lineage(scanned.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key")))
    margin = 450 * (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5
    pairs, stars = split_lists(sketch_lists(sets, percent), sizes_fit, percent)
    pairs = cut_lineage(with_both(pairs, sets).where(estimated_percent() >= percent - margin).select("a", "b"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(
        stars.select(F.explode(F.array("set_id", "hub")))).distinct()
    chosen = docs.select(row_key().alias("row_key"), "text").join(
        sets.join(wanted, "set_id", "left_semi").select("row_key"), "row_key", "left_semi")
    full = cut_lineage(scan_sets(chosen, whole=True).dropDuplicates(["set_id"]))
    links = cut_lineage(confirmed(pairs, full, percent))
    if not stars.isEmpty():
        stars = one_hub(stars)
    left, allowed, growth, few = stars.count(), inf, 4, stars.limit(0)
    # The first round deals members out to several lists each; after that, rounds go on while they halve the lists.
    while BLOCK < left <= allowed:
        allowed, growth = growth * left, 0.5
        compared = compare_with_hub(stars, full, percent)
        similar = (100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n") + F.col("n_hub"))
        links = cut_lineage(links.union(compared.where(similar).select("set_id", "hub")))
        marked = mark_linked(compared, links)
        # A block of open members is soon compared with all others; more are told apart by their differences first.
        few = few.union(marked.where(F.col("open").between(1, BLOCK)).select("set_id", "hub"))
        pairs, stars = split_lists(difference_lists(marked.where(F.col("open") > BLOCK)), differences_fit, percent)
        links = cut_lineage(links.union(confirmed(pairs, full, percent)))
        left = stars.count()
    stars = cut_lineage(stars.union(few).distinct())
    return links if stars.isEmpty() else links.union(compare_blocks(stars, links, full, percent))


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word 5-shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs doc_id and text. Words are split at white space, A-Z in lower
    case. Texts under five words are one shingle; null and empty texts have none and
    link to nothing. Returns doc_id, row_key, n_shingles, component_id (smallest
    doc_id of the group) and kept (true for that document). Rows equal in doc_id and
    text are treated alike; without any doc_id in a group all its rows are kept.
    """
    scanned = cut_lineage(scan_sets(docs.select("doc_id", row_key().alias("row_key"), "text")))
    roots = contracted_components(similar_pairs(docs, scanned, percent)).withColumnRenamed("node", "set_id")
    smallest = (scanned.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
                .join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    groups = smallest.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_set = smallest.join(groups, "root").select("set_id", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (scanned.join(of_set, "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", alone.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def run_group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group, at 85 percent."""
    return group_near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), percent=85).drop("row_key")
