"""Benchmark passages in training documents, found by winnowing.

Every document and every benchmark item keeps the smallest k-gram hash of each
sliding window, so any span of ``window`` words that both contain leaves the
same hash in both.  Hashes are joined, and each hit is extended to the whole
windows around it, which are compared word by word.  Everything is expressed in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import spread
from barflow.llm.texts import keyed_rows
from barflow.session import materialize

#: Letters a-z, digits and non-ASCII characters; doubled backslashes for SQL.
WORD = r"[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A hash and the place of its k-gram share a long: the place has the low bits.
PLACE_BITS = 28


WORDS = f"regexp_extract_all(translate(coalesce(text, ''), '{UPPER}', '{LOWER}'), '{WORD}', 0)"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once per
    row; the optimizer would copy a column of an inner select into each call of
    the function that reads it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _grams(words: str, size: int, body: str) -> str:
    """``body`` over ``grams``: hash and place of each run of ``size`` words."""
    run = ", ".join(f"hashes[i + {j}]" for j in range(size))
    grams = f"""if(size(hashes) < {size}, cast(array() as array<bigint>),
        transform(sequence(0, size(hashes) - {size}), i -> (shiftleft(xxhash64({run}), {PLACE_BITS}) | i)))"""
    return _let("hashes", f"transform({words}, w -> xxhash64(w))", _let("grams", grams, body))


def _minima(words: str, gram: int, window: int) -> str:
    """The distinct minima of all windows of ``window`` words, the leftmost of equal hashes."""
    span = window - gram + 1
    return _grams(words, gram, f"""if(size(grams) < {span}, cast(array() as array<bigint>), array_distinct(
        transform(sequence(1, size(grams) - {span} + 1), i -> array_min(slice(grams, i, {span})))))""")


def _spread(table: DataFrame, picks: str, gram: int, *keep: str) -> DataFrame:
    """A row for each pick: ``hash``, ``place`` and the size of its k-gram."""
    rows = table.select(*keep, F.explode(F.expr(picks)).alias("pick"))
    return rows.select(*keep, F.shiftright("pick", PLACE_BITS).alias("hash"), F.lit(gram).alias("gram"),
                       F.col("pick").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place"))


def _item_probes(items: DataFrame, gram: int, window: int) -> DataFrame:
    """hash, gram, item_id and ``spans``: the windows around the k-gram, as their
    distance from it, their size and their words.  An item shorter than a window
    is one k-gram of all its words."""
    reach = window - gram
    found = _spread(items.where(F.size("words") >= window), _minima("words", gram, window), gram, "item_id", "words")
    found = found.select("hash", "gram", "item_id", F.lit(False).alias("short"), F.expr(f"""
        transform(sequence(greatest(0, place - {reach}), least(place, size(words) - {window})), s -> named_struct(
            'shift', s - place, 'size', {window}, 'words', array_join(slice(words, s + 1, {window}), ' ')))
        """).alias("spans"))
    whole = F.expr("array(named_struct('shift', 0, 'size', size(words), 'words', array_join(words, ' ')))")
    for size in range(1, window):
        short = _spread(items.where(F.size("words") == size), _grams("words", size, "grams"), size, "item_id", "words")
        found = found.unionByName(short.select("hash", "gram", "item_id", F.lit(True).alias("short"),
                                               whole.alias("spans")))
    return found


def _shared_hashes(rows: DataFrame, benchmark: DataFrame, window: int, gram: int, broadcast_rows: int) -> DataFrame:
    """``row`` and ``hits``, the places where a hash of the row's ``text`` is one
    of the benchmark's, for the rows that have any."""
    items = benchmark.select("item_id", F.expr(WORDS).alias("words")).distinct()
    probes = materialize(_item_probes(items, gram, window), "benchmark-hashes")
    kinds = probes.groupBy("gram", "short").count().collect()  # one row for each size below a window at most
    small = sum(k["count"] for k in kinds) <= broadcast_rows

    placed = _spread(rows, _minima(WORDS, gram, window), gram, "row").withColumn("short", F.lit(False))
    for size in sorted(k["gram"] for k in kinds if k["short"]):
        whole = _spread(rows, _grams(WORDS, size, "grams"), size, "row").withColumn("short", F.lit(True))
        placed = placed.unionByName(whole)
    hits = placed.join(F.broadcast(probes) if small else probes, ["hash", "gram", "short"])
    hits = hits.groupBy("row").agg(F.collect_set(F.struct("place", "item_id", "spans")).alias("hits"))
    return materialize(hits, "benchmark-hits")


def _passages(rows: DataFrame, keep: str) -> DataFrame:
    """The column ``keep`` of each row and what its ``text`` really shares with the
    benchmark around its ``hits`` (null: none)."""
    found = """if(hits is null, null, array_sort(flatten(transform(hits, h -> transform(
        filter(h.spans, s -> h.place + s.shift >= 0 and
            array_join(slice(words, greatest(h.place + s.shift, 0) + 1, s.size), ' ') = s.words),
        s -> named_struct('start', h.place + s.shift, 'size', s.size, 'item', cast(h.item_id as string)))))))"""
    both = _let("words", WORDS, f"named_struct('n_words', size(words), 'found', {found})")
    spans = rows.select(keep, F.expr(both).alias("both"))
    spans = spans.select(keep, F.col("both.n_words").alias("n_words"), F.col("both.found").alias("found"))
    counted = spans.select(keep, F.col("n_words").cast("long").alias("n_words"), F.expr("""
        coalesce(aggregate(found, named_struct('n', 0L, 'end', 0L),
          (a, s) -> named_struct('n', a.n + greatest(0L, s.start + s.size - greatest(a.end, cast(s.start as bigint))),
                                 'end', greatest(a.end, cast(s.start + s.size as bigint))),
          a -> a.n), 0L)""").alias("n_hit"), F.expr("""
        coalesce(array_sort(array_distinct(filter(transform(found, s -> s.item), x -> x is not null))),
                 cast(array() as array<string>))""").alias("items"))
    return counted.select(keep, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          (F.col("n_hit") > 0).alias("contaminated"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5,
                        broadcast_rows: int = 200_000) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any occurrence
    of ``window`` consecutive words of an item, or of a whole shorter item),
    n_items (items with such occurrences), items_sha256 (of their ids, sorted as
    strings and comma-joined) and contaminated (n_hit > 0).

    Null and empty texts have no words and hit nothing; items without words are
    ignored, and items without an id mark words but are not counted.  Rows that
    repeat id and text get equal results.

    The hashes of the benchmark are sent to all tasks when they are at most
    ``broadcast_rows``, which is counted first; otherwise both sides shuffle.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    hits = _shared_hashes(rows.select("row", "text"), benchmark, window, gram, broadcast_rows)
    return _passages(rows.join(hits, "row", "left"), "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5,
                      broadcast_rows: int = 200_000) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.  Each
    row is judged by its own text, also where ids are missing or repeat.

    Only documents that share a hash with the benchmark are compared with it.  What
    they and the others are joined with are short lists of row hashes, written first
    so that Spark knows their size; it shuffles no document unless a list is long.
    """
    rows = keyed_rows(docs)
    hits = _shared_hashes(rows.select("row", "document.text"), benchmark, window, gram, broadcast_rows)
    suspects = rows.join(materialize(hits.select("row"), "benchmark-suspects"), "row", "left_semi")
    suspects = materialize(suspects.select("row", "document.text").distinct(), "benchmark-suspect-texts")
    # comparing takes long for few bytes, so adaptive execution must not merge its tasks
    judged = _passages(spread(suspects.join(hits, "row"), "row"), "row").where("contaminated")
    return rows.join(materialize(judged.select("row"), "contaminated"), "row", "left_anti").select("document.*")
