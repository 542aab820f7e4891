"""Finding benchmark passages in training documents, in built-in expressions only.

The benchmark's word n-grams are broadcast as a hash table. Every window of a document probes it by
hash, and a hit counts once its words are seen to be the same. The corpus is never shuffled for
this: only hits are.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from pulseloom.llm.columns import (
    ascii_lower,
    bind,
    document_key,
    matches,
    text_or_empty,
)
from pulseloom.llm.frames import broadcast_if_small, unique_column_name, join_lookup
from pulseloom.sources.tables import union_all
from pulseloom.workspace import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Words are runs of ASCII letters, digits and anything beyond ASCII. Listed one by one, and not as
# ranges, the other characters compile to a single table lookup.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_BYTES_PER_ENTRY, _BYTES_PER_ITEM = 96, 32


def _tokenize_text() -> Column:
    return matches(ascii_lower(text_or_empty()), _WORD)


def _explode_window_starts(rows: DataFrame) -> DataFrame:
    """A row for each ``start``, from 0, of a run of ``length`` of the ``words``."""
    last_start = size("words") - col("length")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return rows.withColumn("start", explode(starts))


def _window() -> Column:
    return F.slice("words", col("start") + 1, "length")


def benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct ``ngram`` with the ``item_ids`` that hold it. A short item is one n-gram."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_text().alias("words")
    )
    items = items.withColumn("length", least(size("words"), lit(window_words)))
    by_ngram = _explode_window_starts(items.filter("length > 0")).groupBy(
        _window().alias("ngram")
    )
    return by_ngram.agg(collect_set("item_id").alias("item_ids"))


def _match_ngrams(docs: DataFrame, ngrams: DataFrame, lengths: list[int]) -> DataFrame:
    texts = docs.select(document_key().alias("key"), _tokenize_text().alias("words"))
    texts = texts.withColumn("length", explode(lit(lengths).cast("array<int>")))
    # Hashing the words in place gives the hash of their array without building it.
    members = [
        when(col("length") > offset, col("words")[col("start") + offset])
        for offset in range(max(lengths, default=1))
    ]
    same_hash = xxhash64(*members) == xxhash64("ngram")
    # Wrapped like this, the check of the words is no join key, and only hits pay for it.
    same_words = coalesce(_window() == col("ngram"), lit(False))
    hits = _explode_window_starts(texts).join(broadcast(ngrams), same_hash & same_words)
    return hits.select("key", "start", "length", "item_ids")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """All verified hits. A benchmark too large for one broadcast takes a scan per share of it."""
    ngrams = materialize(benchmark_ngrams(benchmark, window_words), "benchmark-ngrams")
    entry_bytes = (
        octet_length(array_join("ngram", ""))
        + size("ngram") * 16
        + size("item_ids") * _BYTES_PER_ITEM
        + _BYTES_PER_ENTRY
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(entry_bytes), collect_set(size("ngram"))
    ).first()
    count = math.ceil((total_bytes or 1) / max_bytes)
    shares = (
        ngrams.filter(pmod(F.hash("ngram"), count) == number) for number in range(count)
    )
    return union_all(
        [materialize(_match_ngrams(docs, share, lengths), "hits") for share in shares]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, the positions of their ``hit_words`` and the ``item_ids`` found.

    Both arrays are sorted, the ids as strings. Case of A to Z and ASCII punctuation are ignored.
    Null and empty texts have no words, on either side. An item without an id causes hits but is
    not listed, and repeated items are listed once. Each row of ``docs`` gives one row, whatever
    its id, and columns with the names of the added ones are replaced. An empty benchmark hits
    nothing.
    """
    positions = sequence("start", col("start") + col("length") - 1)

    def union_of(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    hits = _find_benchmark_matches(docs, benchmark, window_words, max_broadcast_bytes)
    by_document = hits.groupBy("key").agg(
        union_of(positions).alias("hit_words"),
        union_of(col("item_ids")).alias("item_ids"),
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    found = join_lookup(
        docs.withColumn("n_words", n_words), document_key(), by_document
    )
    arrays = ("hit_words", "item_ids")
    return found.withColumns({name: coalesce(name, array()) for name in arrays})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` finds nothing, unchanged."""
    key = unique_column_name(docs, "key")
    hits = _find_benchmark_matches(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    contaminated = materialize(
        hits.select(col("key").alias(key)).distinct(), "contaminated"
    )
    keyed = docs.withColumn(key, document_key())
    return keyed.join(broadcast_if_small(contaminated), key, "left_anti").drop(key)


def remove_contaminated_words(text: Column, hit_words: Column) -> Column:
    """``text`` without the words at these positions and the separators that follow them."""

    def cut(pieces: Column) -> Column:
        kept = array_except(sequence(lit(0), size(pieces) - 1), hit_words)
        opening = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        return concat_ws(
            "", opening, transform(kept, lambda position: pieces[position])
        )

    pieces = matches(text, f"{_WORD}[{_SEPARATORS}]*")
    return when(size(hit_words) > 0, bind(pieces, cut)).otherwise(text)
