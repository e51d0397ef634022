"""Expand the catalog's abbreviations and report gaps in coverage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.text import or_empty, strip, text_array, text_map
from skiprank.operators.matching import SPELLED_OUT_SPECIMENS, SpecimenRule
from skiprank.plans.sizing import create_local_df, prepare_lookup_table
from skiprank.schemas import CODE_PHRASES, CODED_FIELDS, DOC_ID, TEXT_FIELDS

# Maps each field to the column holding its searchable text after code expansion.
SEARCH_COLUMNS = {
    field: f"{field}_text" if field in CODED_FIELDS else field for field in TEXT_FIELDS
}

# Lookups in a map literal are linear scans, so larger code books use a join instead.
_MAX_LITERAL_PHRASES = 200


@dataclass(frozen=True)
class CodeBook:
    """Lookup from lowercase codes to phrases, stored as per-field mappings or as a DataFrame."""

    phrases: Mapping[str, Mapping[str, str]] | DataFrame

    @classmethod
    def from_table(cls, code_phrases: DataFrame) -> Self:
        rows = sorted(code_phrases.limit(_MAX_LITERAL_PHRASES + 1).collect())
        if len(rows) > _MAX_LITERAL_PHRASES:
            return cls(code_phrases)
        return cls(
            {
                f: {r.code: r.phrase for r in rows if r.field_name == f}
                for f in CODED_FIELDS
            }
        )

    def spell_out(
        self, df: DataFrame, fields: Sequence[str] = CODED_FIELDS
    ) -> DataFrame:
        """Add a non-null search column per field, expanding e.g. 'Ser/Plas' to 'serum plasma'."""
        if not isinstance(self.phrases, DataFrame):
            return df.withColumns(
                {SEARCH_COLUMNS[field]: self._looked_up(field) for field in fields}
            )
        for field in fields:
            expansions = prepare_lookup_table(self._joined(df, field), "spelled-codes")
            df = df.join(expansions, or_empty(field) == F.col("_coded")).drop("_coded")
        return df

    def unknown(self, codes: DataFrame) -> DataFrame:
        """Return rows whose ``code`` matches no known code or phrase for their ``field_name``."""
        table = self.phrases
        if not isinstance(table, DataFrame):
            rows = (
                (field, *entry)
                for field, mapping in table.items()
                for entry in mapping.items()
            )
            table = create_local_df(codes.sparkSession, rows, CODE_PHRASES)
        known_codes = table.select(
            "field_name", F.explode(F.array("code", "phrase")).alias("code")
        )
        return codes.join(known_codes, ["field_name", "code"], "left_anti")

    def _looked_up(self, field: str) -> Column:
        phrase_map = text_map(self.phrases[field])
        expanded = F.transform(
            _codes(field), lambda c: F.coalesce(F.try_element_at(phrase_map, c), c)
        )
        return F.array_join(expanded, " ")

    def _joined(self, df: DataFrame, field: str) -> DataFrame:
        """Return each distinct value of ``field`` as ``_coded``, with its expanded text."""
        field_phrases = self.phrases.filter(F.col("field_name") == field)
        words = F.collect_list(
            F.struct("place", F.coalesce("phrase", "code").alias("word"))
        )
        return (
            df.select(or_empty(field).alias("_coded"))
            .distinct()
            .select("_coded", F.posexplode(_codes("_coded")).alias("place", "code"))
            .join(
                field_phrases.groupBy("code").agg(F.max("phrase").alias("phrase")),
                "code",
                "left",
            )
            .groupBy("_coded")
            .agg(
                F.array_join(F.sort_array(words)["word"], " ").alias(
                    SEARCH_COLUMNS[field]
                )
            )
        )


# Default specimen and property abbreviations, used when a job is not given a code table.
STANDARD_CODES = CodeBook(
    {
        "system": {
            "bld": "blood",
            "plas": "plasma",
            "ser": "serum",
            "ur": "urine",
            "csf": "cerebrospinal fluid",
        },
        "property": {
            "mcnc": "mass concentration",
            "scnc": "substance concentration",
            "cnt": "count",
            "titr": "titer",
            "prthr": "presence or threshold",
        },
    }
)


def combined_text() -> Column:
    """Concatenate all four search columns. Codes must already be expanded."""
    return strip(F.concat_ws(" ", *map(or_empty, SEARCH_COLUMNS.values())))


def normalized_texts(catalog: DataFrame, codes: CodeBook) -> DataFrame:
    """Return the expanded fields and combined search text for each catalog entry."""
    expanded_cols = (SEARCH_COLUMNS[field] for field in CODED_FIELDS)
    return codes.spell_out(catalog).select(
        DOC_ID, *expanded_cols, combined_text().alias("combined_text")
    )


def count_unknown_codes(catalog: DataFrame, codes: CodeBook) -> DataFrame:
    """Count the catalog entries that use each code missing from the code book."""
    used_codes = F.array(
        *(F.array_except(_codes(field), text_array([""])) for field in CODED_FIELDS)
    )
    codes_by_field = F.map_from_arrays(text_array(CODED_FIELDS), used_codes)
    return codes.unknown(
        catalog.select(F.explode(codes_by_field).alias("field_name", "codes"))
        .select("field_name", F.explode("codes").alias("code"))
        .groupBy("field_name", "code")
        .agg(F.count("*").alias("entries"))
    )


def specimen_filter_outcomes(
    catalog: DataFrame, codes: CodeBook, rule: SpecimenRule = SPELLED_OUT_SPECIMENS
) -> DataFrame:
    """Report whether each system passes ``rule``, would pass after code expansion, or fails."""
    systems = catalog.groupBy(or_empty("system").alias("system")).agg(
        F.count("*").alias("entries")
    )
    outcome = (
        F.when(rule.admits("system"), "kept")
        .when(rule.admits("system_text"), "lost_abbreviated")
        .otherwise("dropped")
    )
    expanded = codes.spell_out(systems, ["system"]).select(
        "system", "system_text", "entries"
    )
    return expanded.withColumn("outcome", outcome)


def _codes(field: str) -> Column:
    return F.transform(F.split(F.lower(or_empty(field)), "/"), strip)
