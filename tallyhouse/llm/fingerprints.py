"""Homomorphic multiset fingerprints of a document's paragraphs, in built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors, lane by
lane, modulo 2^32 (Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). So
the order of paragraphs does not matter, and one can be inserted or deleted without rereading the
rest. The hashed values are small and centred on zero, which makes the sum a random projection as
well: the cosine of two fingerprints estimates that of the two multisets of paragraphs.

Accidental collisions are out of reach, but the hash is not meant to withstand forgery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, select_texts, sanitize_text

LANES = 64
LANE_BITS = 32
# A paragraph adds between minus and plus this much to each lane.
AMPLITUDE = 127

_MODULUS = 1 << LANE_BITS
_DIGITS = LANE_BITS // 4
_INLINE_WHITESPACE = " \t\x0b\x0c\r"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_paragraphs` and the `fingerprint` in hexadecimal.

    Two texts have the same fingerprint if they have the same paragraphs equally often. A null,
    empty or blank text has none, and all zeros. Repeated rows each get a row, a null id passes
    through, and an empty table gives no rows. Nothing is shuffled.
    """
    text = F.col("text")
    return select_texts(docs).select(
        "doc_id",
        F.size(split_paragraphs(text)).cast("bigint").alias("n_paragraphs"),
        to_hex(fingerprint(text)).alias("fingerprint"),
    )


def update_fingerprints(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Bring the result of `fingerprint_documents` up to date without reading any document.

    Each edit has a `doc_id`, the `inserted` and the `deleted` paragraphs as texts; either may be
    null. Edits are summed before they are shuffled, so their order and number do not matter, and
    a repeated edit applies each time. Edits of a null or unknown id are ignored.
    """
    inserted = sanitize_text("inserted")
    deleted = sanitize_text("deleted")
    gained = F.size(split_paragraphs(inserted)) - F.size(split_paragraphs(deleted))
    change = F.array_append(
        subtract_fingerprints(fingerprint(inserted), fingerprint(deleted)), gained
    )
    sums = [F.sum(F.col("change")[lane]) for lane in range(LANES + 1)]
    changes = (
        edits.select("doc_id", change.alias("change"))
        .groupBy("doc_id")
        .agg(F.array(*sums[:LANES]).alias("change"), sums[LANES].alias("gained"))
    )
    updated = to_hex(add(from_hex(F.col("fingerprint")), F.col("change")))
    return (
        fingerprints.select("doc_id", "n_paragraphs", "fingerprint")
        .join(changes, "doc_id", "left")
        .select(
            "doc_id",
            (F.col("n_paragraphs") + F.coalesce("gained", F.lit(0))).alias(
                "n_paragraphs"
            ),
            F.coalesce(updated, "fingerprint").alias("fingerprint"),
        )
    )


def split_paragraphs(text: Column) -> Column:
    """The lines of a text that are not blank, without their outer white space."""
    lines = F.split(sanitize_text(text), "\n")
    return F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(_INLINE_WHITESPACE))), ""
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of `LANES` numbers."""
    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )

    def lane_sum(hashed: Column, lane: Column) -> Column:
        def accumulate(total: Column, digest: Column) -> Column:
            return (
                total + F.pmod(F.xxhash64(lane, digest), 2 * AMPLITUDE + 1) - AMPLITUDE
            )

        return F.pmod(
            F.aggregate(hashed, F.lit(0).cast("bigint"), accumulate), _MODULUS
        )

    return bind_once(
        digests,
        lambda hashed: F.transform(
            _lane_indexes(), lambda lane: lane_sum(hashed, lane)
        ),
    )


def add(left: Column, right: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + b, _MODULUS))


def subtract_fingerprints(whole: Column, part: Column) -> Column:
    """The fingerprint of the paragraphs that remain."""
    return F.zip_with(whole, part, lambda a, b: F.pmod(a - b, _MODULUS))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """1 for equal fingerprints, else their cosine, at least 0. Its error is about 1/sqrt(LANES)."""

    def signed(lane: Column) -> Column:
        return (F.pmod(lane + _MODULUS // 2, _MODULUS) - _MODULUS // 2).cast("double")

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    def cosine(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        ratio = F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
        return F.when(a == b, 1.0).otherwise(
            F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
        )

    return bind_once(
        F.array(F.transform(left, signed), F.transform(right, signed)), cosine
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text of fixed length."""
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column) -> Column:
    """The inverse of `to_hex`."""

    def lane_value(lane: Column) -> Column:
        return F.conv(F.substring(text, lane * _DIGITS + 1, _DIGITS), 16, 10).cast(
            "bigint"
        )

    return F.when(text.isNotNull(), F.transform(_lane_indexes(), lane_value))


def _lane_indexes() -> Column:
    return F.sequence(F.lit(0), F.lit(LANES - 1))
