"""Search for benchmark items inside long documents by MinHash containment, in DataFrame functions only.

An item's sketch holds the smallest hashes of its word shingles; an item too short for one is a single shingle itself. A document that holds at least ``threshold`` of an
item's shingles lacks at most the rest, so a sketch with one hash more than that can't be missed entirely. Items are
partitioned by size, and each partition's sketches are as long as its largest item needs. Documents, however long, are
searched for sketched hashes with all their shingles; what is found is confirmed by the exact share of shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import sized_broadcast, unique_name


#: A letter of a script that puts no spaces between words.
UNSPACED = "([" + "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "])"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; each letter is a word in scripts without spaces."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash for every run of ``width`` words; null if there are too few words."""
    last = F.size(words) - width
    run = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))
    return F.when(last >= 0, run)


def shingle_texts(words: Column, width: int) -> Column:
    """The distinct runs of ``width`` words as texts; null if there are too few words."""
    last = F.size(words) - width
    run = F.transform(F.sequence(F.lit(0), last), lambda i: F.concat_ws(" ", *[words[i + k] for k in range(width)]))
    return F.when(last >= 0, F.array_distinct(run))


def of_widths(shingles: Callable[[Column, int], Column], words: Column, widths: list[int]) -> Column:
    """The shingles of all these widths in one array."""
    if len(widths) == 1:
        return shingles(words, widths[0])
    return F.flatten(F.array_compact(F.array(*[shingles(words, w) for w in widths])))


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment for every document that holds at least ``threshold`` of an item's shingles.

    An item of fewer than ``width`` words is found where all its words follow one another. Texts without words, null ones
    included, are never found. Repeated rows and items with equal texts give one row for each pair of ids. Rows with a null
    id are left out.
    """
    tests = items.select(F.col("item_id"), words_of(F.col("text")).alias("words")).where(
        F.col("item_id").isNotNull() & (F.size("words") > 0)).dropDuplicates(["item_id"]).checkpoint()
    words, short = F.col("words"), F.size("words") < width
    widths = sorted(r.width for r in tests.select(F.least(F.size("words"), F.lit(width)).alias("width")).distinct().collect()) or [width]
    whole = F.when(short, F.array(F.concat_ws(" ", words)))
    texts = tests.select("item_id", F.explode(whole.otherwise(shingle_texts(words, width))).alias("shingle")).checkpoint()
    hashes = F.when(short, F.array(F.xxhash64(words))).otherwise(shingle_hashes(words, width))
    sized = tests.select("item_id", F.array_sort(F.array_distinct(hashes)).alias("hashes"))
    upper = F.pow(2, F.ceil(F.log2(F.size("hashes"))))  # the largest item that this item's partition may hold
    sketch = F.slice("hashes", F.lit(1), F.floor(upper * (1 - threshold) + 1e-9).cast("int") + 1)
    wanted = sized.select(F.explode(sketch).alias("hash")).distinct().checkpoint()
    wanted = sized_broadcast(wanted, wanted.count())

    # Outer generators: Spark derives filters from inner ones, and these would compute the arrays again.
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    hashed = known.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("hashes", of_widths(shingle_hashes, words, widths))
    found = (hashed.select("doc_id", F.explode_outer("hashes").alias("hash")).join(wanted, "hash", "left_semi")
             .select("doc_id").distinct().checkpoint())
    chosen = known.join(sized_broadcast(found, found.count()), "doc_id", "left_semi")
    held = chosen.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.explode_outer(of_widths(shingle_texts, words, widths)).alias("shingle"))
    sizes = texts.groupBy("item_id").agg(F.count("*").alias("size"))
    return (held.join(sized_broadcast(texts, texts.count()), "shingle").groupBy("doc_id", "item_id").agg(F.countDistinct("shingle").alias("held"))
            .join(sizes, "item_id").where(F.col("held") >= F.col("size") * threshold - 1e-9)
            .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; rows with a null doc_id stay."""
    name = unique_name("doc")
    found = find_benchmark_items(docs, items).select(F.col("doc_id").alias(name)).distinct().checkpoint()
    return docs.join(sized_broadcast(found, found.count()), docs["doc_id"] == F.col(name), "left_anti")
