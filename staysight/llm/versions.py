"""Fingerprints that tell how much two versions of a text differ.

A text's paragraphs are hashed into the cells of an invertible Bloom lookup
table: each cell keeps how many hashes fell into it and their exclusive or.
Subtracting two tables cancels what both texts share. Cells with a single hash
left give it away; taking it out of its other cells frees the next ones, until all
differing paragraphs are known. If too many differ the table is built anew,
larger, for those texts alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.texts import read_documents, stage, whole_text

#: A paragraph is a line; longer lines are cut after this many characters.
PARAGRAPH_CHARS = 160
#: Cells per table, in three equal parts; a hash falls into one cell of each part.
CELLS = 24
#: Paragraphs of both texts per table at the first attempt; a table that fails is split into four.
TABLE_PARAGRAPHS = 8
ATTEMPTS = 6
PEEL_ROUNDS = 12


def paragraph_hashes(text: Column) -> Column:
    """The different paragraphs of a text as 64-bit hashes."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0)), lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1))


def _cell(key: Column, part: int, attempt: int) -> Column:
    third = CELLS // 3
    return F.pmod(F.xxhash64(key, F.lit(2 + part + 3 * attempt)), F.lit(third)).cast("int") + part * third


def _cells(hashes: DataFrame, group: list[str], attempt: int) -> DataFrame:
    """Collect rows (group, key, sign) into one table per group: an array of (cell, n, key, check)."""
    spread = hashes.select(*group, "key", "sign", F.explode(F.array(*[_cell(F.col("key"), p, attempt) for p in range(3)])).alias("cell"))
    filled = spread.groupBy(*group, "cell").agg(
        F.sum("sign").cast("int").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor(_check(F.col("key"))).alias("check"))
    return filled.where("n != 0 or key != 0").groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("cell", "n", "key", "check"))).alias("cells"))


def _peeled(cells: Column, attempt: int) -> Column:
    """(hashes recovered, whether the table came out empty)."""
    def take_out(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["key"]) == c["check"])),
            lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"),
                               F.array(*[_cell(c["key"], p, attempt) for p in range(3)]).alias("at"))))

        def without(found: Column) -> Column:
            def rest(cell: Column) -> Column:
                return F.aggregate(
                    F.filter(found, lambda s: F.array_contains(s["at"], cell["cell"])), cell,
                    lambda c, s: F.struct(c["cell"].alias("cell"), (c["n"] - s["n"]).alias("n"),
                                          c["key"].bitwiseXOR(s["key"]).alias("key"),
                                          c["check"].bitwiseXOR(s["check"]).alias("check")))
            left = F.filter(F.transform(state["cells"], rest), lambda c: (c["n"] != 0) | (c["key"] != 0))
            return F.struct(left.alias("cells"), (state["found"] + F.size(found)).alias("found"))

        # transform over a one-element array evaluates ``single`` once.
        return F.when(F.size(state["cells"]) == 0, state).otherwise(F.get(F.transform(F.array(single), without), F.lit(0)))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, take_out,
                       lambda s: F.struct(s["found"].alias("found"), (F.size(s["cells"]) == 0).alias("complete")))


def _table(key: Column, attempt: int) -> Column:
    """The table of a hash: one of ``tables`` at first, then one of four for each split."""
    table = F.pmod(F.xxhash64(F.lit(0), key), F.col("tables"))
    for split in range(1, attempt + 1):
        table = table * 4 + F.pmod(F.xxhash64(F.lit(split), key), F.lit(4))
    return table


def count_differences(pairs: DataFrame) -> DataFrame:
    """Count the paragraphs that only one of two texts has.

    ``pairs`` is a stored table (pair, a, b) with the texts' paragraph hashes; the
    result is (pair, differing), without pairs that don't differ. A pair's hashes are
    dealt out to tables by hash. The hashes of tables that can't be emptied, and only
    those, are dealt out to four times as many; what is left after the last attempt is
    compared directly.
    """
    signed = F.concat(F.transform("a", lambda h: F.struct(h.alias("key"), F.lit(1).alias("sign"))),
                      F.transform("b", lambda h: F.struct(h.alias("key"), F.lit(-1).alias("sign"))))
    open_pairs = pairs.withColumn("tables", F.ceil((F.size("a") + F.size("b")) / TABLE_PARAGRAPHS))
    results = []
    for attempt in range(ATTEMPTS):
        hashes = (open_pairs.repartition("pair").select("pair", "tables", F.explode(signed).alias("h"))
                  .select("pair", _table(F.col("h.key"), attempt).alias("table"), "h.key", "h.sign"))
        peeled = stage(_cells(hashes, ["pair", "table"], attempt)
                       .select("pair", "table", _peeled(F.col("cells"), attempt).alias("p")).select("pair", "table", "p.*"))
        results.append(peeled.where("complete").select("pair", F.col("found").cast("long").alias("differing")))
        failed = peeled.where("not complete")
        if failed.isEmpty():
            break

        def unsolved(side: str, attempt: int = attempt) -> Column:
            return F.filter(side, lambda h: F.array_contains("failed", _table(h, attempt))).alias(side)

        open_pairs = stage(open_pairs.join(failed.groupBy("pair").agg(F.collect_list("table").alias("failed")), "pair")
                           .select("pair", "tables", unsolved("a"), unsolved("b")))
    else:
        direct = F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))
        results.append(open_pairs.select("pair", direct.cast("long").alias("differing")))
    return _union(results).groupBy("pair").agg(F.sum("differing").alias("differing"))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _range_bucket(ids: Column, splits: np.ndarray) -> Column:
    """How many of the ascending ``splits`` lie at or below the id; NULL counts as the smallest."""
    if not len(splits):
        return F.lit(0)
    width = int(np.ceil(np.sqrt(len(splits))))
    runs = [splits[i:i + width] for i in range(0, len(splits), width)]
    before = F.size(F.filter(F.lit(np.array([r[0] for r in runs])), lambda s: s <= ids))
    run = F.element_at(F.array(*[F.lit(r) for r in runs]), F.greatest(before, F.lit(1)))
    return F.coalesce((F.greatest(before, F.lit(1)) - 1) * width + F.size(F.filter(run, lambda s: s <= ids)), F.lit(0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text beside the one with the next smaller doc_id.

    The last document is followed by the first. Rows without a doc_id come last.
    Documents are dealt out by ranges of doc_id; the first of each range is also
    sent to the range before it, so every text moves once and no range waits for
    another.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    bucket = _range_bucket(F.col("doc_id"), np.unique(np.array(found or [], np.int64)))
    tops = sorted((r["bucket"], r["top"]) for r in ids.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("top")).collect())
    # One row per range: the first document of each range also closes the next higher one.
    guests = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    closing = spark.createDataFrame(guests, "__top long, __closes int")
    rows = docs.select("doc_id", whole_text().alias("text"))
    own = F.struct(bucket.cast("int").alias("bucket"), F.lit(0).alias("guest"))
    guest = F.when(F.col("__closes").isNotNull(), F.array(own, F.struct(F.col("__closes").alias("bucket"), F.lit(1).alias("guest"))))
    placed = (rows.join(F.broadcast(closing), F.col("doc_id").eqNullSafe(F.col("__top")), "left")
              .select("doc_id", "text", F.explode(F.coalesce(guest, F.array(own))).alias("at"))
              .select("doc_id", "text", "at.bucket", "at.guest"))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "next_text")


def edit_end(text: Column, other: Column) -> Column:
    """The text with its last third replaced by as many first characters of another."""
    length = F.length(text)
    third = F.floor(length / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - third), F.substring(other, F.lit(1), third))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited version ends with the beginning of the next document (by descending
    doc_id). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the share of paragraphs that the
    document has in common with its edited version and with the next document. Two
    empty texts are fully alike and have empty fingerprints.
    """
    texts = with_next_text(docs).withColumn("edited_text", edit_end(F.col("text"), F.col("next_text")))
    rows = stage(texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        paragraph_hashes(F.col("text")).alias("own"), paragraph_hashes(F.col("edited_text")).alias("edited"),
        paragraph_hashes(F.col("next_text")).alias("next"), F.monotonically_increasing_id().alias("row")))

    hashes = rows.repartition("row").select("row", F.explode(F.array(
        F.struct(F.lit(0).alias("v"), F.col("own").alias("hashes")), F.struct(F.lit(1).alias("v"), F.col("edited").alias("hashes")))).alias("t"))
    tables = _cells(hashes.select("row", "t.v", F.explode("t.hashes").alias("key"), F.lit(1).alias("sign")), ["row", "v"], 0)
    written = F.concat_ws(" ", F.transform("cells", lambda c: F.concat_ws(
        ".", c["cell"].cast("string"), c["n"].cast("string"), F.lower(F.hex(c["key"])))))
    prints = tables.groupBy("row").agg(F.max(F.when(F.col("v") == 0, written)).alias("fingerprint"),
                                       F.max(F.when(F.col("v") == 1, written)).alias("edited_fingerprint"))

    pairs = stage(rows.select(F.explode(F.array(
        F.struct((F.col("row") * 2).alias("pair"), F.col("own").alias("a"), F.col("edited").alias("b")),
        F.struct((F.col("row") * 2 + 1).alias("pair"), F.col("own").alias("a"), F.col("next").alias("b")))).alias("p")).select("p.*"))
    differing = count_differences(pairs).groupBy(F.floor(F.col("pair") / 2).alias("row")).agg(
        F.sum(F.when(F.col("pair") % 2 == 0, F.col("differing"))).alias("from_edited"),
        F.sum(F.when(F.col("pair") % 2 == 1, F.col("differing"))).alias("from_next"))

    def alike(count: str, other: str) -> Column:
        total = F.size("own") + F.size(other)
        return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(F.col(count), F.lit(0)) / total)

    return rows.join(prints, "row", "left").join(differing, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
        alike("from_edited", "edited").alias("near_edited"), alike("from_next", "next").alias("near_next"))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions."""
    return compare_versions(read_documents(spark, data_dir))
