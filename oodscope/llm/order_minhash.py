"""Document fingerprints by Order MinHash, which follow edit distance.

Plain MinHash sees a text as a set of k-mers and can't tell a text from one with
its parts swapped. Order MinHash numbers the occurrences of each k-mer, lets
each part of the signature select the few with the smallest hashes, puts them
back into text order and hashes the tuple. Parts of two signatures agree if both
texts hold the same selected k-mers, as often and in the same order.

K-mers are runs of words, and one hash gives both a k-mer's part and its rank in
it, so a text is hashed once for all parts. All steps are SQL expressions over
arrays of longs: (hash, position) packed into one number sorts and compares fast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words to a k-mer, k-mers to a tuple, and the signature's parts as a power of two.
KMER_WORDS = 5
TUPLE = 2
PART_BITS = 6
WORD = r"[^\x20\x09-\x0D]+"
# The low bits of a packed number hold the k-mer's position, up to 16 million words.
_AT = (1 << 24) - 1


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "signature", kmer_words: int = KMER_WORDS,
                     tuple_size: int = TUPLE, part_bits: int = PART_BITS) -> DataFrame:
    """`rows` with the Order MinHash signature of the whole column `text`, an array of ints.

    Each number holds a part and the 16-bit hash of its tuple, in order of the
    parts. Parts that no k-mer falls in are left out, so short texts have short
    signatures; texts without words, and null ones, have an empty one. A text of
    fewer words than a k-mer is one k-mer. Equal texts have equal signatures.
    """
    kept = rows.columns
    part = lambda x: f"shiftrightunsigned({x}, {64 - part_bits})"
    # Each step reads the one before it several times, so Spark computes each once a row.
    steps = {
        "_words": f"transform(regexp_extract_all(coalesce({text}, ''), r'{WORD}', 0), w -> xxhash64(w))",
        "_kmers": f"""sort_array(transform(
            slice(_words, 1, greatest(size(_words) - {kmer_words - 1}, least(size(_words), 1))),
            (w, i) -> xxhash64(w, {', '.join(f'get(_words, i + {j})' for j in range(1, kmer_words))}) & ~{_AT}L
                      | least(i, {_AT})))""",
        # A k-mer's first occurrence keeps its hash; the others, which follow it, get one of hash and number.
        "_firsts": """filter(_kmers, (x, i) -> i = 0 or shiftright(x, 24) != shiftright(get(_kmers, i - 1), 24))""",
        "_repeats": """if(size(_firsts) = size(_kmers), array(), filter(transform(_kmers, (x, i) -> i),
            i -> i > 0 and shiftright(get(_kmers, i), 24) = shiftright(get(_kmers, i - 1), 24)))""",
        "_runs": """filter(transform(_repeats, (i, r) -> r),
            r -> r = 0 or get(_repeats, r) != get(_repeats, r - 1) + 1)""",
        "_numbered": f"""if(size(_repeats) = 0, _kmers, sort_array(concat(_firsts, flatten(transform(_runs, (start, r) ->
            transform(slice(_repeats, start + 1, coalesce(get(_runs, r + 1), size(_repeats)) - start), (i, nth) ->
                xxhash64(shiftright(get(_kmers, i), 24), nth) & ~{_AT}L | coalesce(get(_kmers, i), 0L) & {_AT}))))))""",
        "_chosen": f"""filter(_numbered,
            (x, i) -> i < {tuple_size} or {part('x')} != {part(f'get(_numbered, i - {tuple_size})')})""",
        "_starts": f"""filter(transform(_chosen, (x, i) -> i),
            i -> i = 0 or {part('get(_chosen, i)')} != {part('get(_chosen, i - 1)')})""",
        name: f"""transform(_starts, (start, r) -> cast(
            {part('get(_chosen, start)')} << 16
            | xxhash64(transform(
                sort_array(transform(slice(_chosen, start + 1, coalesce(get(_starts, r + 1), size(_chosen)) - start),
                                     x -> struct(x & {_AT} as at, shiftright(x, 24) as kmer))),
                x -> x.kmer)) & 65535 as int))""",
    }
    for column, expression in steps.items():
        rows = rows.withColumn(column, F.expr(expression))
    return rows.select(*(F.col(c) for c in kept if c != name), name)


def as_text(signature: str) -> Column:
    """A signature as a string of 6 hexadecimal digits for each part."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(one: str, other: str) -> Column:
    """The share of parts, of those that either signature has, that agree: 0 to 1. Two empty ones are alike."""
    parts = F.size(F.array_union(F.transform(one, lambda x: F.shiftright(x, 16)),
                                 F.transform(other, lambda x: F.shiftright(x, 16))))
    return F.when(parts == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.greatest(parts, F.lit(1)))


def fingerprint_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited copies of them, and how alike they are.

    `pairs` holds doc_id, text and its signature, edited, and next_signature, that
    of another text to compare with (null: of an empty one). Null texts count as empty.
    """
    signed = with_fingerprint(pairs, "edited", "edited_signature") \
        .withColumn("next_signature", F.coalesce("next_signature", F.array().cast("array<int>")))
    return signed.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                         F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                         as_text("signature").alias("fingerprint"), as_text("edited_signature").alias("edited_fingerprint"),
                         likeness("signature", "edited_signature").alias("near_edited"),
                         likeness("signature", "next_signature").alias("near_next"))
