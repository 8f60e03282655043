"""Unsupervised discovery of property categories in free-text damage entries.

An entry names an object and often adds a quantity, condition or location: "3 X WIRE FENCE BENT AT
MILL ROAD". The words of the name form a collocation, while the text after them varies. Categories
are therefore the frequent entry prefixes, excluding longer or misspelled variants of other ones.
Topic models such as LDA perform poorly here because the extra words outnumber the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_text, trigrams
from crashlens.operators.broadcasts import join_lookup
from crashlens.operators.joins import lookup_join
from crashlens.operators.ranking import with_row_number
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

MIN_CATEGORY_ENTRIES = 2

# A bigram is a collocation if it accounts for over half of its first word's occurrences. A leading
# bigram may instead account for over half of the second's and a tenth of the first's (ROAD SIGN).
MIN_COLLOCATION_SHARE = 0.5
MIN_PREFIX_SHARE = 0.1

# Prepositions that introduce a location and so end the property name.
LOCATION_PREPOSITIONS = ("at", "by", "in", "near", "on")

# A text matches a category if it contains at least this fraction of the category's trigrams.
MIN_MATCH_SCORE = 0.6

# A name is a typo of one this many times as frequent if it is contained in it or within two edits.
TYPO_FREQUENCY_RATIO = 8
MAX_TYPO_EDITS = 2

# Each edit changes at most three trigrams.
_MAX_CHANGED_TRIGRAMS = 3 * MAX_TYPO_EDITS

NO_PROPERTY = "(no property)"
OTHER_PROPERTY = "(other)"


def categorize_damage_entries(tables: CrashTables) -> DataFrame:
    """Return each distinct damage entry with its ``topic``, ``topic_nbr`` and ``match`` score.

    Categories are numbered from 1 by descending frequency. An unmatched entry is labeled
    ``(no property)`` (0) if it is missing or reports no damage, and ``(other)`` (-1) otherwise.
    """
    entries = materialize(
        tables.damages.withColumn("words", normalize_text("damaged_property"))
    )
    text_counts = materialize(
        entries.groupBy("words").agg(F.count("*").alias("entries"))
    )
    matches = match_best_categories(text_counts, discover_categories(text_counts))
    fallback_nbr = F.when(_is_no_damage_text("words"), 0).otherwise(-1)
    fallback_topic = F.when(_is_no_damage_text("words"), NO_PROPERTY).otherwise(
        OTHER_PROPERTY
    )
    return join_lookup(entries, matches, ["words"], "left").select(
        "crash_id",
        "damaged_property",
        F.coalesce("topic_nbr", fallback_nbr).alias("topic_nbr"),
        F.coalesce("topic", fallback_topic).alias("topic"),
        "match",
    )


def discover_categories(text_counts: DataFrame) -> DataFrame:
    """Derive categories (``name``, ``topic_nbr``, ``topic``) from ``words`` and ``entries`` counts.

    A name becomes a category unless it is a variant of a more frequent name or, on a tie, a shorter
    one. Negations such as "no damage" are treated as categories too, so they absorb their own typos.
    """
    names = materialize(
        _extract_prefix_names(text_counts).filter(
            F.col("entries") >= MIN_CATEGORY_ENTRIES
        )
    )
    variants = (
        _find_canonical_candidates(names)
        .filter(_is_variant_of_candidate())
        .select("name")
        .distinct()
    )
    categories = materialize(names.join(variants, "name", "left_anti"))

    is_negation = _is_no_damage_text("name") | F.col("name").rlike("^no( |$)")
    property_categories = with_row_number(
        categories.filter(~is_negation), "entries", tie="name"
    ).select(
        "name",
        F.col("place").cast("int").alias("topic_nbr"),
        F.col("name").alias("topic"),
    )
    negations = categories.filter(is_negation).select(
        "name", F.lit(0), F.lit(NO_PROPERTY)
    )
    return materialize(property_categories.union(negations))


def match_best_categories(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the best category for each matching ``words`` value, breaking ties by frequency.

    Property categories take precedence over negations, as in "GATE - NO DAMAGE". Prefix filtering
    indexes each category by just enough of its rarest trigrams that every match must contain one.
    """
    index = (
        _explode_ranked_trigrams(categories)
        .filter(F.col("share") >= MIN_MATCH_SCORE)
        .select("trigram", *categories.columns)
    )
    keyed_texts = _with_text_key(texts)
    probes = keyed_texts.select("key", F.explode(trigrams("words")).alias("trigram"))
    candidates = join_lookup(probes, index, ["trigram"]).drop("trigram").distinct()
    topic_nbr = F.col("topic_nbr")
    best_match = F.max_by(
        F.struct(topic_nbr, "topic", "match"),
        F.struct(topic_nbr > 0, "match", -topic_nbr),
    )
    return (
        candidates.join(keyed_texts, "key")
        .withColumn("match", _trigram_containment("name", "words"))
        .filter(F.col("match") >= MIN_MATCH_SCORE)
        .groupBy("key", "words")
        .agg(best_match.alias("best"))
        .select("words", "best.*")
    )


def _extract_prefix_names(text_counts: DataFrame) -> DataFrame:
    """Extract each text's leading collocation as ``name`` and sum the ``entries`` per name."""
    # Strip leading single letters, which normalization leaves from quantities such as "3 X".
    stripped_text = F.regexp_replace("words", r"^(?:\p{L} )++", "")
    texts = _with_text_key(text_counts.filter(F.col("words") != "")).withColumn(
        "list", F.split(stripped_text, " ")
    )
    tokens = texts.select("*", F.posexplode("list").alias("place", "word")).select(
        "key",
        "entries",
        "place",
        "word",
        F.get("list", F.col("place") + 1).alias("next"),
    )
    bigrams = materialize(
        tokens.groupBy("word", "next").agg(F.sum("entries").alias("together"))
    )
    word_counts = bigrams.groupBy("word").agg(F.sum("together"))
    for side in ("word", "next"):
        bigrams = lookup_join(bigrams, word_counts.toDF(side, f"{side}_uses"), [side])
    word_share, next_share = (
        F.col("together") / F.col(f"{side}_uses") for side in ("word", "next")
    )
    collocations = bigrams.filter(~F.col("next").isin(*LOCATION_PREPOSITIONS)).select(
        "word",
        "next",
        (word_share > MIN_COLLOCATION_SHARE).alias("sticks"),
        ((next_share > MIN_COLLOCATION_SHARE) & (word_share > MIN_PREFIX_SHARE)).alias(
            "opens"
        ),
    )
    extends_prefix = F.col("sticks") | (F.col("opens") & (F.col("place") == 0))
    prefix_ends = (
        join_lookup(
            tokens,
            collocations.filter(F.greatest("sticks", "opens")),
            ["word", "next"],
            "left",
        )
        .filter(~extends_prefix.eqNullSafe(True))
        .groupBy("key")
        .agg(F.min("place").alias("end"))
    )
    name = F.array_join(F.slice("list", 1, F.col("end") + 1), " ").alias("name")
    return (
        texts.join(prefix_ends, "key")
        .groupBy(name)
        .agg(F.sum("entries").alias("entries"))
    )


def _explode_ranked_trigrams(names: DataFrame) -> DataFrame:
    """Return one row per name and ``trigram``, ranked within the name by ``rarity`` (1 is rarest).

    ``share`` is the cumulative fraction of the name's trigrams, from the most frequent to this one.
    """
    name_trigrams = names.withColumn("trigram", F.explode(trigrams("name")))
    name_window = Window.partitionBy("name")
    return (
        lookup_join(
            name_trigrams, name_trigrams.groupBy("trigram").count(), ["trigram"]
        )
        .withColumn(
            "share", F.cume_dist().over(name_window.orderBy(F.desc("count"), "trigram"))
        )
        .withColumn(
            "rarity",
            F.row_number().over(name_window.orderBy("count", F.desc("trigram"))),
        )
    )


def _find_canonical_candidates(names: DataFrame) -> DataFrame:
    """Pair each ``name`` and its ``entries`` with higher-ranked canonical candidates (``rival``).

    For containment in either direction, the blocking keys are enough of the contained name's rarest
    trigrams that the other name must have one. Only short names can lose every trigram to a typo,
    so those are also joined on their deletion variants.
    """
    priority = F.struct("entries", (-F.length("name")).alias("brevity"), "name")

    def join_candidates(
        variants: DataFrame, candidates: DataFrame, key: str
    ) -> DataFrame:
        candidates = candidates.select(key, priority.alias("rival"))
        return lookup_join(
            variants.select(key, "name", "entries"), candidates, [key]
        ).drop(key)

    name_trigrams = materialize(_explode_ranked_trigrams(names))
    short_names = names.filter(F.length("name") <= _MAX_CHANGED_TRIGRAMS)
    deletions = short_names.withColumn("remnant", F.explode(_deletion_variants("name")))
    is_match_key = F.col("share") >= MIN_MATCH_SCORE
    is_typo_key = is_match_key | (F.col("rarity") <= _MAX_CHANGED_TRIGRAMS + 1)
    may_have_typos = F.col("entries") >= TYPO_FREQUENCY_RATIO * MIN_CATEGORY_ENTRIES
    return (
        join_candidates(name_trigrams, name_trigrams.filter(is_match_key), "trigram")
        .union(
            join_candidates(
                name_trigrams.filter(is_typo_key),
                name_trigrams.filter(may_have_typos),
                "trigram",
            )
        )
        .union(join_candidates(deletions, deletions.filter(may_have_typos), "remnant"))
        .filter(priority < F.col("rival"))
        .distinct()
    )


def _deletion_variants(name: str) -> Column:
    """Return the name and all variants with up to ``MAX_TYPO_EDITS`` characters deleted."""

    def delete_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array(name)
    for _ in range(MAX_TYPO_EDITS):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants


def _is_variant_of_candidate() -> Column:
    is_typo = (F.col("entries") * TYPO_FREQUENCY_RATIO <= F.col("rival.entries")) & (
        (_trigram_containment("name", "rival.name") >= MIN_MATCH_SCORE)
        | (F.levenshtein("name", "rival.name", MAX_TYPO_EDITS) >= 0)
    )
    contains_candidate = _trigram_containment("rival.name", "name") >= MIN_MATCH_SCORE
    return contains_candidate | is_typo


def _trigram_containment(name: str, text: str) -> Column:
    return F.size(F.array_intersect(trigrams(name), trigrams(text))) / F.size(
        trigrams(name)
    )


def _with_text_key(texts: DataFrame) -> DataFrame:
    """Add a compact hash ``key`` so that long texts aren't copied to every exploded row."""
    return texts.withColumn("key", F.unhex(F.md5("words")))


def _is_no_damage_text(column: str) -> Column:
    words = F.col(column)
    return words.isin("", "na", "unknown", "none") | words.contains("no damage")
