"""Substring containment join implemented as an equi-join.

Joining on ``contains`` would compare every text with every needle (the string to search for).
Instead, each needle uses one of its substrings, its anchor, as the join key, and each text is
exploded into its distinct substrings of every anchor length. Candidate pairs are then verified
against the full needle and text. The choice of anchor therefore affects only the cost, so the
substring that occurs in the fewest texts is used.

A needle such as 'in' has no rare substring and appears in many queries, which skews the join.
Unless the needles can be broadcast, such hot keys are salted on both sides into a grid of tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.plans.limits import GROUP_ROWS, task_count
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import (
    fits_broadcast,
    prepare_lookup_table,
    materialize_and_check_broadcast,
)
from skiprank.plans.tiles import StripedSide, tiled_join
from skiprank.schemas import quoted

# Up to this many needles, anchor on the prefix: false positives cost less than counting substrings.
FEW_NEEDLES = 1000

# Substring frequencies are estimated from a sample sized to contain a hot key this many times.
_SIGHTINGS = 1000
_TILES_PER_TASK = 4
_START_LENGTH = 4


def containment_join(
    texts: DataFrame,
    text: str,
    needles: DataFrame,
    needle: str,
    anchor_length: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``texts`` to every row of ``needles`` it contains as a literal substring.

    The ``within`` columns are additional equi-join keys. Anchors have at most ``anchor_length``
    characters: longer anchors produce more substrings but fewer false-positive candidates.
    """
    return NeedleIndex.of(needles, needle, anchor_length).found_in(texts, text, within)


@dataclass(frozen=True)
class NeedleIndex:
    """The needle side of ``containment_join``, which can be prepared before the texts are known.

    ``with_choice`` counts the needles longer than ``anchor_length``, and ``lengths`` holds the
    distinct anchor lengths across all needles.
    """

    rows: DataFrame
    needle: str
    anchor_length: int
    fits_broadcast: bool
    with_choice: int
    lengths: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, needle: str, anchor_length: int) -> Self:
        rows = rows.filter(F.isnotnull(needle))
        needle_length = F.length(needle)
        anchor_lengths = F.collect_set(F.least(needle_length, F.lit(anchor_length)))
        aggregates = (
            fits_broadcast(rows),
            F.count_if(needle_length > anchor_length),
            anchor_lengths,
        )
        rows, *stats = materialize_with_aggregates(rows, "needles", *aggregates)
        return cls(rows, needle, anchor_length, *stats)

    def found_in(
        self, texts: DataFrame, text: str, within: Sequence[str] = ()
    ) -> DataFrame:
        needle, length = self.needle, self.anchor_length
        substrings = F.concat(
            *(_substrings(text, n) for n in sorted(self.lengths) or [length])
        )
        key = [*within, "_anchor"]
        anchor_col = F.explode(F.array_distinct(substrings)).alias("_anchor")

        if self.fits_broadcast and self.with_choice <= FEW_NEEDLES:
            anchored_needles = self.rows.withColumn(
                "_anchor", F.substring(needle, 1, length)
            )
            can_broadcast = True
        else:
            fraction = min(1.0, _SIGHTINGS / GROUP_ROWS.get(texts.sparkSession))
            grouped_sample = (
                texts.sample(fraction, seed=0).select(*within, anchor_col).groupBy(*key)
            )
            frequencies = grouped_sample.agg((F.count("*") / fraction).alias("_offers"))
            anchored_needles = with_rarest_anchor(
                self.rows, needle, length, frequencies
            )
            anchored_needles, can_broadcast = materialize_and_check_broadcast(
                anchored_needles, "anchored-needles"
            )

        exploded_texts = texts.select("*", anchor_col)
        candidates = (
            exploded_texts.join(F.broadcast(anchored_needles), key)
            if can_broadcast
            else _assign_tiles(exploded_texts, anchored_needles, key)
        )
        return candidates.filter(F.contains(text, needle)).drop("_anchor", "_offers")


def with_rarest_anchor(
    needles: DataFrame, needle: str, anchor_length: int, frequencies: DataFrame
) -> DataFrame:
    """Add each needle's least frequent substring as ``_anchor`` and its frequency as ``_offers``.

    Any other columns of ``frequencies`` are additional join keys between texts and needles.
    """
    within = frequencies.drop("_anchor", "_offers").columns
    exceeds_anchor_length = F.length(needle) > anchor_length
    candidate_anchors = F.when(
        exceeds_anchor_length, _substrings(needle, anchor_length)
    ).otherwise(F.array(needle))
    rarest = F.min(
        F.struct(F.coalesce("_offers", F.lit(0.0)).alias("_offers"), "_anchor")
    )
    selected_anchors = (
        needles.select(*within, needle)
        .distinct()
        .withColumn("_anchor", F.explode(candidate_anchors))
        .join(
            prepare_lookup_table(frequencies, "substring-counts"),
            [*within, "_anchor"],
            "left",
        )
        .groupBy(*within, needle)
        .agg(rarest.alias("_rarest"))
        .select(*within, needle, "_rarest.*")
    )
    return needles.join(
        prepare_lookup_table(selected_anchors, "anchors"), [*within, needle]
    )


def _assign_tiles(
    exploded_texts: DataFrame, anchored_needles: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run a tiled join, splitting hot anchors according to their number of candidate pairs.

    Each anchor's tile grid is shaped to minimize row replication.
    """
    spark = exploded_texts.sparkSession
    text_count = F.col("texts")
    needle_count = F.col("needles")
    max_tiles = F.lit(_TILES_PER_TASK * task_count(spark))
    tile_count = F.least(
        F.ceil(text_count * needle_count / GROUP_ROWS.get(spark)), max_tiles
    )
    text_stripes = F.least(
        F.ceil(F.sqrt(tile_count * text_count / needle_count)), tile_count
    )
    grid_shape = {
        "_text_stripes": text_stripes,
        "_needle_stripes": F.ceil(tile_count / text_stripes),
    }
    hot_anchors = (
        anchored_needles.groupBy(*key)
        .agg(
            F.greatest(F.max("_offers"), F.lit(1)).alias("texts"),
            F.count("*").alias("needles"),
        )
        .filter(tile_count > 1)
        .select(*key, *(count.alias(name) for name, count in grid_shape.items()))
    )
    hot_anchors = prepare_lookup_table(hot_anchors, "hot-anchors")

    def build_striped_side(rows: DataFrame, stripe_count_col: str) -> StripedSide:
        stripe_by = list(map(quoted, rows.columns))
        return StripedSide(
            rows.join(hot_anchors, key, "left"),
            stripe_by,
            F.coalesce(stripe_count_col, F.lit(1)),
        )

    sides = map(
        build_striped_side,
        (_prefilter_substrings(exploded_texts, anchored_needles), anchored_needles),
        grid_shape,
    )
    return tiled_join(*sides, key).drop(*grid_shape)


def _prefilter_substrings(
    exploded_texts: DataFrame, anchored_needles: DataFrame
) -> DataFrame:
    """Drop substrings whose prefix matches no anchor's prefix, to reduce shuffle volume."""
    prefix = F.substring("_anchor", 1, _START_LENGTH)
    anchor_prefixes = prepare_lookup_table(
        anchored_needles.select(prefix.alias("_start")).distinct(), "anchor-starts"
    )
    return exploded_texts.join(anchor_prefixes, prefix == F.col("_start"), "left_semi")


def _substrings(text: str, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
