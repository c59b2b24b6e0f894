"""Personal data in texts, and the words that give it away.

Addresses, numbers of cards and phones have a form and are found by it. Masking
them is not always enough: a word that hardly occurs without a certain address
still tells whose text it is. Co-occurrence over the corpus measures this. With
``P(e)`` the share of documents that name an entity and ``P(e|t)`` that among the
documents with a term, the term discloses ``log(P(e|t) / P(e)) / log(1 / P(e))`` of
the entity's information: 1 if the term never occurs without it, 0 if it says
nothing. Terms past a threshold are masked too, wherever they stand. Only DataFrame operations are used.

The patterns consume text exactly as a plain leftmost search does, but start where
a match can start only, so long runs of fitting characters cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservekit.llm.storing import store

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: 14 to 19 digits, with at most one space or hyphen between two, and no more digits on either side.
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
#: 10 to 15 digits after a plus, and no more to follow.
PHONE = r"\+[0-9](?:[ ().-]*+[0-9]){9,14}+(?![ ().-]*+[0-9])"
TERM = r"\p{L}++"
MASKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<TERM>"}


@dataclass(frozen=True)
class DisclosureSettings:
    """A term is masked in all documents if it discloses at least ``threshold`` of an entity.

    Against chance, the documents with both must show the entity in ``min_contexts``
    different surroundings, the ``reach`` characters on either side; copies of a text are one.
    """

    threshold: float = 0.9
    reach: int = 100
    min_contexts: int = 3


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(hit: Column) -> Column:
    """Whether the digits of ``hit`` pass the Luhn check."""
    back = F.reverse(_digits(hit))

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(back, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), add) % 10 == 0


def _low_parts(hit: Column) -> Column:
    return F.forall(F.split(hit, r"\."), lambda part: F.regexp_like(part, F.lit("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


def spans_of(text: Column, pattern: Column, kind: int, valid=None) -> Column:
    """Spans (start, kind, end) of the pattern's matches in ``text``, in code points; matches are not empty."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        kept = span if valid is None else F.when(valid(pair["hit"]), span).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    pairs = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda h, g: F.struct(h.alias("hit"), g.alias("gap")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.size(hits) > 0, found).otherwise(none)


def identifier_spans(text: Column) -> Column:
    """Spans of addresses and numbers in ``text`` (not null), by start, then kind."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    found = [
        F.when(F.contains(text, F.lit("@")), spans_of(text, F.lit(EMAIL), 0)).otherwise(none),
        spans_of(text, F.lit(IP), 1, _low_parts),
        spans_of(text, F.lit(CARD), 2, luhn),
        F.when(F.contains(text, F.lit("+")), spans_of(text, F.lit(PHONE), 3)).otherwise(none),
    ]
    return F.array_sort(F.concat(*found))


def _terms(docs: DataFrame) -> DataFrame:
    """Every row's doc_key with each of its terms once; parts of addresses are none."""
    clear = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", EMAIL, " ")).otherwise(F.col("text"))
    return docs.select("doc_key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(clear), F.lit(TERM), F.lit(0)))).alias("term"))


def disclosing_terms(docs: DataFrame, found: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """(doc_key, term) of every document that holds a term which discloses an identifier.

    ``docs``: doc_key and text; ``found``: doc_key and ``mentions``, an array of
    (entity, before, after). Repeated rows count as often as they occur.
    """
    copies = found.groupBy("doc_key").agg(F.count("*").alias("copies"), F.first("mentions").alias("mentions"))
    named = store(
        copies.select("doc_key", "copies", F.inline("mentions"))
        .groupBy("doc_key", "entity", "copies").agg(F.min(F.xxhash64("before", "after")).alias("context"))
    )
    recurring = store(
        named.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= settings.min_contexts).drop("contexts")
    )
    most = recurring.agg(F.max("with_entity")).first()[0]
    if most is None:
        return named.select("doc_key", F.lit("").alias("term")).limit(0)
    total = float(max(2, docs.count()))

    def at_most(with_entity: Column) -> Column:
        """In how many documents a term can be and still disclose the entity, if it is in all of the entity's."""
        return with_entity * F.pow(total / with_entity, F.lit(1 - settings.threshold)) + 1

    with_term = _terms(docs).groupBy("term").agg(F.count("*").alias("with_term"))
    with_term = store(with_term.where((F.col("with_term") >= settings.min_contexts) & (F.col("with_term") <= at_most(F.lit(most)))))
    entities = store(named.join(recurring, "entity"))
    holders = docs.join(entities.select("doc_key").distinct(), "doc_key", "left_semi")
    together = _terms(holders).distinct().join(with_term, "term").join(entities, "doc_key")
    told = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    telling = store(
        together.where(F.col("with_term") <= at_most(F.col("with_entity")))
        .groupBy("term", "entity", "with_term", "with_entity")
        .agg(F.sum("copies").alias("both"), F.count_distinct("context").alias("contexts"))
        .where((F.col("contexts") >= settings.min_contexts) & (told >= settings.threshold * F.log(total / F.col("with_entity"))))
        .select("term").distinct()
    )
    return _terms(docs).join(telling, "term", "left_semi").select("doc_key", "term").distinct()


def find_personal_data(docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """doc_key, doc_id and ``personal`` of every row of ``docs`` (doc_id, text).

    ``personal`` lists spans (start, kind, end) by start and kind, the kind being an
    index into :data:`KINDS`. Positions count code points, the end is exclusive, and spans of
    different kinds may overlap. Null and empty texts have none. Repeated rows
    get equal spans; doc_key tells rows apart by id and text.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    reach = settings.reach

    def mention(span: Column) -> Column:
        text = F.substring("text", span["start"] + 1, span["end"] - span["start"])
        value = F.when(span["kind"] == 0, F.lower(text)).when(span["kind"] == 1, text).otherwise(_digits(text))
        first = F.greatest(span["start"] - reach, F.lit(0))
        before = F.substring("text", first + 1, span["start"] - first)
        return F.struct(
            F.concat_ws(":", span["kind"], value).alias("entity"),
            before.alias("before"),
            F.substring("text", span["end"] + 1, F.lit(reach)).alias("after"),
        )

    spotted = keyed.withColumn("spans", identifier_spans(F.col("text")))
    found = store(spotted.select("doc_key", "doc_id", "spans", F.transform("spans", mention).alias("mentions")))
    terms = store(disclosing_terms(keyed, found.where(F.size("spans") > 0), settings))
    # terms are letters only, so they stand for themselves in a pattern
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})"))
    patterns = terms.groupBy("doc_key").agg(pattern.alias("pattern"))
    more = keyed.join(patterns, "doc_key").select("doc_key", spans_of(F.col("text"), F.col("pattern"), 4).alias("more"))
    more = more.groupBy("doc_key").agg(F.first("more").alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))
    return found.join(more, "doc_key", "left").select("doc_key", "doc_id", spans.alias("personal"))


def mask_personal_data(docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """``docs`` with every span of personal data replaced by the name of its kind."""
    found = find_personal_data(docs, settings).where(F.size("personal") > 0).select("doc_key", "personal").distinct()
    masks, text = F.array(*[F.lit(MASKS[kind]) for kind in KINDS]), F.col("row.text")

    def replace(state: Column, span: Column) -> Column:
        clear = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mask = F.when(span["start"] >= state["at"], F.get(masks, span["kind"])).otherwise("")
        return F.struct(F.concat(state["out"], clear, mask).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    done = F.aggregate("personal", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), replace)
    masked = F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    # a row travels as one value, so its own columns may have any name
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    joined = rows.join(found, "doc_key", "left").withColumn("masked", F.when(F.col("personal").isNull(), text).otherwise(masked))
    return joined.select(*[F.col("masked").alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of identifiers by kind, the digest of their spans, and all spans as text."""
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind in range(4)],
        F.sha2(as_text(F.filter("personal", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        as_text(F.col("personal")).alias("spans"),
    )
