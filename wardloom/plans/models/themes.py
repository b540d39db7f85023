"""Theme extraction from free-text diagnoses, as a substitute for the diagnosis codes that the schema lacks.

A condition name is identified by its ability to form a diagnosis almost on its own, regardless of word position.
Severity terms are too frequent to be informative, and treatments only co-occur with a condition. Each word is
therefore weighted by its highest shares of a diagnosis's total inverse document frequency (IDF).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.functions.text import words
from wardloom.operators.joins import lookup
from wardloom.operators.numbering import number_rows
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source
from wardloom.sources.scratch import materialize

# Fallback theme for stays whose diagnosis shares no words with any other diagnosis.
NO_THEME, NO_LABEL = 0, "(unspecified)"

# Exponent of the power mean, which favours a word's highest IDF shares without depending on a single diagnosis.
_POWER = 8
# Labels use the highest-weighted words that appear in at least this fraction of a theme's stays.
_LABEL_WORDS, _LABEL_SHARE = 3, 0.9


def diagnosis_themes(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    themes: int = 20,
) -> DataFrame:
    """Extract recurring themes from the diagnoses and assign each stay to one.

    Stays with the same highest-weighted word share a theme, labelled with the words common to nearly all of them. All
    words except Spanish stop words are counted across all stays, so rare conditions also get a theme. ``themes`` is the
    approximate number of main themes and caps the IDF, so much rarer words, such as drug names, gain no extra weight.
    Returns the ``stay_themes`` table; ``diagnosis_themes`` holds stay counts per theme, numbered by descending count.
    """

    def plan(tables: Snapshot) -> Change:
        stays = tables["admissions"]
        distinct_words = F.array_distinct(words(F.col("diagnosis")))
        tokens = stays.select(
            "admission_id", F.posexplode(distinct_words).alias("at", "word")
        )
        tokens = materialize(
            tokens.filter(
                ~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("spanish"))
            )
        )
        top_word = F.max(F.struct("weight", "word")).over(
            Window.partitionBy("admission_id")
        )["word"]
        weighted_tokens = lookup(
            tokens, {"word": _word_weights(tokens, stays.count(), themes)}
        )
        tokens_with_top_word = materialize(weighted_tokens.withColumn("lead", top_word))

        labels = _build_theme_labels(tokens_with_top_word)
        theme_sizes = labels.groupBy("theme").agg(
            F.sum("stay_count").alias("stay_count")
        )
        theme_lookup = labels.join(
            number_rows(theme_sizes, "theme_id", [F.desc("stay_count"), "theme"]),
            "theme",
        )
        top_words = tokens_with_top_word.filter("word = lead").select(
            "admission_id", "lead"
        )
        matched_stays = lookup(
            top_words,
            {
                "lead": theme_lookup.selectExpr(
                    "lead", "int(theme_id) AS theme_id", "theme"
                )
            },
        ).drop("lead")
        assignments = stays.select("admission_id").join(
            matched_stays, "admission_id", "left"
        )
        assignments = materialize(
            assignments.fillna({"theme_id": NO_THEME, "theme": NO_LABEL})
        )
        summary = assignments.groupBy("theme_id", "theme").agg(
            F.count("*").alias("stay_count")
        )
        return Change(replace={"stay_themes": assignments, "diagnosis_themes": summary})

    return Database(spark, source, target).apply("diagnosis_themes", plan)[
        "stay_themes"
    ]


def _word_weights(tokens: DataFrame, stay_count: int, themes: int) -> DataFrame:
    """Compute the ``weight`` of each ``word`` that appears in more than one diagnosis."""
    capped_idf = F.least(
        F.log((stay_count + 1) / F.col("count")), F.lit(math.log(2 * themes))
    )
    idf_by_word = materialize(
        tokens.groupBy("word").count().withColumn("rarity", capped_idf)
    )
    idf_share = F.col("rarity") / F.sum("rarity").over(
        Window.partitionBy("admission_id")
    )
    token_shares = (
        lookup(tokens, {"word": idf_by_word})
        .withColumn("share", idf_share)
        .filter("count > 1")
    )
    # Round so that words that always co-occur get equal weights, regardless of summation order.
    weight = F.round(F.avg(F.pow("share", _POWER)) ** (1 / _POWER), 6)
    return materialize(token_shares.groupBy("word").agg(weight.alias("weight")))


def _build_theme_labels(tokens: DataFrame) -> DataFrame:
    """Return the ``stay_count`` and ``theme`` label per ``lead`` word, with label words ordered by mean position."""
    by_word = tokens.groupBy("lead", "word", "weight")
    word_counts = materialize(
        by_word.agg(F.count("*").alias("stays"), F.avg("at").alias("at"))
    )
    stay_counts = word_counts.filter("word = lead").selectExpr(
        "lead", "stays AS stay_count"
    )
    frequent_words = lookup(word_counts, {"lead": stay_counts}).filter(
        F.col("stays") >= _LABEL_SHARE * F.col("stay_count")
    )
    top_words = F.slice(
        F.sort_array(F.collect_list(F.struct("weight", "word", "at")), asc=False),
        1,
        _LABEL_WORDS,
    )
    ordered_words = F.sort_array(
        F.transform(top_words, lambda x: F.struct(x["at"], x["word"].alias("word")))
    )
    return materialize(
        frequent_words.groupBy("lead", "stay_count").agg(
            F.array_join(ordered_words["word"], " ").alias("theme")
        )
    )
