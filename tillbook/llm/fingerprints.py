"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common words carry no signal, and very rare ones are mostly typos and serial numbers. The lexicon holds the terms
in between, so the hash of a text's sorted lexicon terms is unaffected by changes to any other term. Additional hashes
cover random subsets of the lexicon, and each is also unaffected by changes to terms outside its subset. The subsets
come in several sizes, so the fraction of matching hashes falls gradually as two texts diverge. Subsets of the same
size are disjoint, so a changed term affects at most one of them.

The implementation uses only built-in Spark functions and represents each term by its 64-bit hash.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize, materialize_counted

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Covers document frequencies from 1 in 5 down to 1 in 10,000 distinct texts.
IDF_BAND = (math.log(5), math.log(10_000))
# Texts with fewer lexicon terms would match unrelated texts, so they are fingerprinted on all their terms.
MIN_TERMS = 5
MAX_INLINE_TERMS = 500_000
TERMS_PER_BUCKET = 8
SUBSET_HASH_BITS = 32


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each ``term`` that occurs in more than one distinct text and whose IDF lies within ``idf_band``.

    IDF is ln(distinct texts / distinct texts containing the term). Duplicate texts count once, so they cannot push
    their own terms out of the band. Null is treated as empty text, and empty input produces an empty lexicon.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digest_counts, num_distinct_texts = materialize_counted(
        texts.groupBy("digest").agg(F.count("*").alias("copies"))
    )
    texts = lookup(
        texts, materialize(digest_counts.filter("copies > 1")), ["digest"]
    ).fillna({"copies": 1})
    # Divide by the number of copies to count each text once without shuffling its duplicates together.
    occurrences = texts.select(
        F.explode_outer(_distinct_term_hashes(F.col("text"))).alias("term"), "copies"
    )
    partial_counts = occurrences.groupBy("term", "copies").agg(
        F.expr("count(*) DIV copies").alias("texts")
    )
    doc_frequencies = partial_counts.groupBy("term").agg(F.sum("texts").alias("count"))
    idf = F.log(F.lit(num_distinct_texts) / F.col("count"))
    return materialize(
        doc_frequencies.filter("term IS NOT NULL AND count > 1")
        .filter(idf.between(*idf_band))
        .select("term")
    )


class IMatch:
    """Fingerprint texts using a lexicon and the subsets produced by randomly halving it ``halvings`` times.

    The first ``splits`` halvings keep both halves and later ones keep only one, giving up to ``2**splits`` subsets of
    each size. More splits distinguish similarity levels more reliably, and more halvings extend this to longer texts.

    A lexicon with at most ``max_inline_terms`` terms is sent to the tasks as a single value, which avoids shuffling
    the texts. Larger lexicons fall back to a join, with identical results.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        splits: int = 4,
        halvings: int = 10,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ):
        if not 0 <= splits <= halvings <= 64:
            raise ValueError(
                "each split is a halving, and each halving uses up one of the 64 bits of a term's hash"
            )
        self._lexicon = lexicon
        self._splits = splits
        self._halvings = halvings
        num_terms = lexicon.count()
        self._buckets = num_terms // TERMS_PER_BUCKET + 1
        self._table = (
            _build_hash_table(lexicon, self._buckets)
            if num_terms <= max_inline_terms
            else None
        )

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint of each full text as dash-separated hashes, left blank for subsets with none of its terms.

        Identical texts get the same fingerprint, as do all texts without letters or digits, including null. Rows are
        processed independently, so empty input stays empty and duplicates are retained. Other columns are preserved,
        but an existing ``output_col`` is replaced.
        """
        df = with_passthrough_columns(
            docs, terms=_distinct_term_hashes(F.col(text_col))
        )
        df = self._joined(df) if self._table is None else self._filtered(df)
        selected_terms = F.when(
            F.size("in_lexicon") >= MIN_TERMS, F.col("in_lexicon")
        ).otherwise(F.col("terms"))
        df = df.withColumn("chosen", F.sort_array(selected_terms))

        hashes = [F.hex(F.xxhash64("chosen"))]
        subsets = F.array("chosen")
        for bit_index in range(self._halvings):
            df = df.withColumn(
                f"subsets_{bit_index}",
                _split_subsets(
                    subsets, bit_index, (0, 1) if bit_index < self._splits else (1,)
                ),
            )
            subsets = F.col(f"subsets_{bit_index}")
            hashes.append(F.transform(subsets, _subset_hash))
        return restore(df, docs, **{output_col: F.concat_ws("-", *hashes)})

    def _filtered(self, df: DataFrame) -> DataFrame:
        def is_in_lexicon(term: Column) -> Column:
            return F.array_contains(
                F.get("buckets", F.pmod(term, self._buckets).cast("int")), term
            )

        def with_lexicon_terms(terms: Column) -> Column:
            return F.struct(
                terms.alias("terms"), F.filter(terms, is_in_lexicon).alias("in_lexicon")
            )

        # Reference each column only once so that Catalyst inlines the hash table instead of copying it into every row.
        terms_struct = F.transform(F.array("terms"), with_lexicon_terms)[0].alias(
            "both"
        )
        result_df = df.withColumn("buckets", self._table.scalar()).select(
            *df.drop("terms").columns, terms_struct
        )
        return result_df.select("*", "both.*")

    def _joined(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("term_list", F.sha2(F.col("terms").cast("string"), 256))
        occurrences = materialize(df.select("term_list", "terms").distinct())
        occurrences = occurrences.select("term_list", F.explode("terms").alias("term"))
        grouped_matches = lookup(
            occurrences, self._lexicon, ["term"], "left_semi"
        ).groupBy("term_list")
        return lookup(
            df,
            materialize(
                grouped_matches.agg(F.collect_list("term").alias("in_lexicon"))
            ),
            ["term_list"],
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring positions blank in both fingerprints. Null if either is null."""

    def compare_hashes(left_hash: Column, right_hash: Column) -> Column:
        return F.when((left_hash != "") | (right_hash != ""), left_hash == right_hash)

    match_flags = F.array_compact(
        F.zip_with(F.split(left, "-"), F.split(right, "-"), compare_hashes)
    )
    return F.array_size(F.array_remove(match_flags, False)) / F.array_size(match_flags)


def _distinct_term_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _split_subsets(
    subsets: Column, bit_index: int, bit_values: Sequence[int]
) -> Column:
    """Split each subset pseudorandomly on bit ``bit_index`` of the term hash, keeping the halves in ``bit_values``."""

    def filter_by_bit(terms: Column, bit_value: int) -> Column:
        return F.filter(
            terms, lambda term: F.bit_get(term, F.lit(bit_index)) == bit_value
        )

    return F.flatten(
        F.transform(
            subsets,
            lambda terms: F.array(
                *(filter_by_bit(terms, bit_value) for bit_value in bit_values)
            ),
        )
    )


def _subset_hash(terms: Column) -> Column:
    truncated_hash = F.shiftrightunsigned(F.xxhash64(terms), 64 - SUBSET_HASH_BITS)
    return F.when(F.size(terms) > 0, F.hex(truncated_hash)).otherwise("")


def _build_hash_table(lexicon: DataFrame, num_buckets: int) -> DataFrame:
    """Return a single row holding an array of the lexicon's terms, bucketed modulo ``num_buckets`` for fast lookup."""
    non_empty_buckets = lexicon.groupBy(F.pmod("term", num_buckets).alias("id")).agg(
        F.collect_list("term").alias("terms")
    )
    all_buckets = lexicon.sparkSession.range(num_buckets).join(
        non_empty_buckets, "id", "left"
    )
    bucket = F.struct("id", F.coalesce("terms", F.array()).alias("terms"))
    return materialize(
        all_buckets.agg(F.sort_array(F.collect_list(bucket))["terms"].alias("buckets"))
    )
