"""Removing lines that repeat, exactly or but for one word, across documents.

Of equal lines the earliest stays, in order of document id and line, however short
they are. Lines of ``min_words`` and more words also go when one word was replaced,
added or left out; in shorter ones a single word says too much. For these each line
emits the hashed keys of its deletion neighbourhood (itself without one word, for each
word), and lines with equal keys are joined and compared.

Words are parted by white space. In scripts that write none between words, each
character is compared like a word, and two of them count as one towards ``min_words``.

A single edit leaves the first four or the last four words of a line as they are, so
only lines that share either with another distinct line, and then half of their
words, need a neighbourhood. Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.llm.storing import store

END_WORDS = 4
SALTS = 256
FILTER_BITS = 24
WHITE = " \t\x0b\f\r"
#: A character, with its marks, of Thai, Lao, Tibetan, Burmese, Khmer, Japanese or Chinese.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]\p{M}*"


def _position() -> Column:
    return F.struct("doc_id", "line_no", "doc_key")


def _lines(docs: DataFrame) -> DataFrame:
    """doc_key, doc_id, line_no and trimmed line of every line that has a word.

    ``plain`` tells that nothing but single spaces parts the words of the line's document.
    """
    plain = ~F.contains("text", F.lit("  ")) & ~F.regexp_like("text", F.lit(f"[{WHITE[1:]}\\u0E00-\\x{{10FFFF}}]"))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", plain.alias("plain"), "text")
    lines = keyed.select("doc_key", "doc_id", "plain", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    trimmed = F.when(F.col("plain"), F.trim("line")).otherwise(F.trim("line", F.lit(WHITE)))
    return lines.withColumn("line", trimmed).where("line <> ''")


def _spaced(line: Column) -> Column:
    """The words of a trimmed line with one space between them."""
    return F.trim(F.regexp_replace(F.regexp_replace(line, f"({UNSPACED})", " $1 "), f"[{WHITE}]+", " "))


def _with_ends(lines: DataFrame, min_words: int) -> DataFrame:
    """Add ``head`` and ``tail``, keys of a line's first and last words; null for lines under ``min_words``.

    They come out of a generator, so that filters on them don't compute them again.
    """
    words = F.col("spaced")
    count = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    halves = F.when(F.col("plain"), 0).otherwise(F.regexp_count(words, F.lit(UNSPACED)))
    enough = (count >= min_words) & (2 * count - halves >= 2 * min_words)
    ends = F.struct(
        F.xxhash64(F.substring_index(words, " ", END_WORDS), F.lit(0)).alias("head"),
        F.xxhash64(F.substring_index(words, " ", -END_WORDS), F.lit(1)).alias("tail"),
    )
    spaced = F.when(F.col("plain"), F.col("line")).otherwise(_spaced(F.col("line")))
    return lines.withColumn("spaced", spaced).select(*lines.columns, F.inline(F.array(F.when(enough, ends))))


def _low(key: Column) -> Column:
    return key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def _marked(keys: DataFrame, column: str) -> DataFrame:
    """The keys' low bits as a table of 64-bit words: at most ``2**FILTER_BITS / 64`` rows, for broadcast."""
    low = _low(F.col(column))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    return keys.groupBy(F.shiftright(low, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _marked_only(rows: DataFrame, columns: list[str], marked: DataFrame) -> DataFrame:
    """The rows with a key in one of ``columns`` whose low bits are marked."""
    passes = []
    for name in columns:
        bits = F.broadcast(marked.select(F.col("word").alias(f"{name}_word"), F.col("bits").alias(f"{name}_bits")))
        rows = rows.join(bits, F.shiftright(_low(F.col(name)), 6) == F.col(f"{name}_word"), "left")
        bit = F.getbit(F.col(f"{name}_bits"), F.col(name).bitwiseAND(F.lit(63)).cast("int"))
        passes.append(F.coalesce(bit == 1, F.lit(False)))
    return rows.where(reduce(lambda x, y: x | y, passes))


def _sharing_a_half(split: DataFrame) -> DataFrame:
    """The lines of ``split`` (line, words) that share a half with another line.

    An edit leaves the first or the last half of the shorter line's words as
    they are. Every line gives the halves for its own length and for one word less.
    """
    words, count = F.col("words"), F.size("words")
    halves = []
    for less in (0, 1):
        half = F.floor((count - less) / 2).cast("int")
        halves.append(F.xxhash64(F.slice(words, F.lit(1), half), count - less, F.lit(0)))
        halves.append(F.xxhash64(F.slice(words, count - half + 1, half), count - less, F.lit(1)))
    ends = store(split.select(F.xxhash64("line").alias("id"), F.explode(F.array(*halves)).alias("half")))
    shared = ends.groupBy("half").count().where("count > 1")
    found = ends.join(shared, "half", "left_semi").select("id").distinct()
    return split.join(found, F.xxhash64("line") == found["id"], "left_semi")


def _near_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``lines`` (line, position; distinct lines) within one word of an earlier one."""
    split = _sharing_a_half(lines.select("line", "position", F.split(_spaced(F.col("line")), " ").alias("words")))
    placed = F.transform("words", lambda w, i: F.xxhash64(w, i))
    loose = F.transform("words", lambda w: F.xxhash64(w))
    zero = F.lit(0).cast("long")

    def folded(hashes: str) -> Column:
        return F.aggregate(hashes, zero, lambda a, b: a.bitwiseXOR(b))

    hashed = store(
        split.select("*", placed.alias("placed"), loose.alias("loose")).select(
            "*", folded("placed").alias("all_placed"), folded("loose").alias("all_loose"), F.size("words").alias("n")
        )
    )
    id_ = F.xxhash64("line").alias("id")

    # one word replaced: equal but for the word at one place
    replaced = F.transform("placed", lambda h, i: F.xxhash64(F.col("all_placed").bitwiseXOR(h), i, F.col("n")))
    keys = hashed.select(id_, "position", F.explode(replaced).alias("key"))
    earliest = keys.groupBy("key").agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
    follow = keys.join(earliest.select("key", "first"), "key").where(F.col("position") > F.col("first"))
    follow = follow.select("position", F.col("first").alias("other")).distinct()

    # one word more or less: a line is another one without one of its words
    whole = hashed.select(F.col("position").alias("short"), F.col("all_loose").alias("key"), F.col("n").alias("short_n"))
    without = hashed.select("position", "n", F.explode(F.array_distinct("loose")).alias("h"), "all_loose")
    without = without.select(F.col("position").alias("long"), F.col("all_loose").bitwiseXOR(F.col("h")).alias("key"), "n")
    added = without.join(whole, "key").where("n = short_n + 1")
    later, earlier = F.greatest("long", "short"), F.least("long", "short")
    pairs = follow.unionByName(added.select(later.alias("position"), earlier.alias("other"))).distinct()

    # compare word by word: what follows the first difference must be equal, past the edit on either side
    side = hashed.select("position", "line", "words")
    both = pairs.join(side, "position").join(side.select(F.col("position").alias("other"), F.col("words").alias("w")), "other")
    a, b = F.col("words"), F.col("w")
    least = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), least), F.slice(b, F.lit(1), least), lambda x, y: x == y)
    both = both.withColumn("at", F.array_position(same, F.lit(False)).cast("int"))

    def after(words: Column, skip: Column) -> Column:
        return F.slice(words, F.col("at") + skip, F.size(words))

    longer = [(F.size(x) >= F.size(y)).cast("int") for x, y in ((a, b), (b, a))]
    return both.where((F.col("at") == 0) | (after(a, longer[0]) == after(b, longer[1]))).select("line").distinct()


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """(doc_key, line_no) of every line of ``docs`` (doc_id, text) that repeats an earlier one.

    Lines are compared without the white space around them; ``min_words`` bounds
    only those that differ in a word. Rows without doc_id come first. Exactly repeated rows have the same places, so a line of one
    doesn't repeat the other's.
    """
    identity = [F.xxhash64("line").alias("line_key"), F.hash("line").alias("line_check")]
    lines = _with_ends(_lines(docs), min_words)
    spots = lines.select(*identity, "head", "tail", "doc_id", "line_no", "doc_key")
    same = ["line_key", "line_check"]
    near = Window.partitionBy(*same, F.pmod("doc_key", F.lit(SALTS))).orderBy("doc_id", "line_no", "doc_key")
    spots = store(spots.withColumn("near", F.rank().over(near)))
    far = Window.partitionBy(*same).orderBy("doc_id", "line_no", "doc_key")
    firsts = store(spots.where("near = 1").withColumn("far", F.rank().over(far)))

    distinct_lines = firsts.where("far = 1 and head is not null").dropDuplicates(same)
    ends = distinct_lines.select(F.explode(F.array("head", "tail")).alias("end")).groupBy("end").count().where("count > 1")
    alike = _marked_only(distinct_lines, ["head", "tail"], store(_marked(ends, "end")))
    marked = store(_marked(alike, "line_key"))
    candidates = _marked_only(_lines(docs).withColumn("line_key", identity[0]), ["line_key"], marked)
    candidates = candidates.groupBy("line").agg(F.min(_position()).alias("position"), F.lit(False).alias("plain"))
    candidates = store(_with_ends(candidates, min_words).where("head is not null").select("line", "position"))
    edited = store(_near_lines(candidates).select(*identity))
    return (
        spots.where("near > 1").select("doc_key", "line_no")
        .unionByName(firsts.where("far > 1").select("doc_key", "line_no"))
        .unionByName(spots.join(edited, same, "left_semi").select("doc_key", "line_no"))
        .distinct()
    )


def deduplicate_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` without repeated lines, plus n_lines and n_removed.

    A null text stays null, with zero lines. A document may end up with an
    empty text. Other columns stay as they are, but for ones named like the two
    counts, which give way.
    """
    gone = store(repeated_lines(docs, min_words).groupBy("doc_key").agg(F.collect_set("line_no").alias("gone")))
    own = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"))
    lines = F.split("doc.text", "\n")
    marked = keyed.join(gone, "doc_key", "left").withColumn("lines", lines)
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    )
    count = F.coalesce(F.size("lines"), F.lit(0))
    return marked.select(
        *[text.alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`") for c in own],
        F.greatest(count, F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"),
    )
