"""Score texts with a hierarchical Pitman-Yor language model of the corpus.

Words are customers of Chinese restaurants.  Each preceding word has a
restaurant of its own.  Its parent is shared by all words of like ending, and
those share one root: a new table in a restaurant is a customer of its parent,
and new tables of the root draw from a uniform choice among all known words and
one unknown.  Seatings are sampled by Gibbs sweeps, and the probabilities after
the first sweeps are averaged.

Documents are dealt into pages.  A page sends its distinct pairs of context and
word once, held-out ones with a count of 0, to buckets by word.  There all pages
are merged, each page's pairs are kept as places in the merged list, and every
sweep seats a bucket by itself: a word's seats depend on other words only through
the restaurants' totals.  Those lie in buckets by restaurant, where each sweep's
tables are added up and told to every bucket of words.  In the end a bucket knows
the probability of all its pairs and sends each page its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.words import Words, mix
from vitalscope.sources.storage import saved, step_tables

#: Restaurants between the root and those of whole words; endings are hashed to them.
ENDINGS = 64
#: Discount and strength of the restaurants of words, of endings and of the root.
DISCOUNT, STRENGTH = (0.8, 0.7, 0.8), (2.0, 5.0, 50.0)
#: Gibbs sweeps in all, and those at the start that don't count.
SWEEPS, BURN_IN = 4, 1
#: Bytes of text per bucket of counts and per page of documents.
BUCKET_BYTES, PAGE_BYTES = 8_000_000, 8_000_000

_END = mix(np.array([1], np.uint64))[0]
#: A context has 48 bits: its ending and 42 of the word's hash; a text's start has ending 0.
_START, _SHIFT = np.uint64(1 << 40), np.uint64(42)
#: Totals of all words, kept like those of contexts: by ending its tables and customers, then one number each.
_TABLES, _CUSTOMERS, _ROOT, _WORDS, _TOKENS = 0, ENDINGS, 2 * ENDINGS, 2 * ENDINGS + 1, 2 * ENDINGS + 2
_COMMON = 2 * ENDINGS + 3

_PAIRS = "bucket bigint, page bigint, words binary, sizes binary, contexts binary, counts binary"
#: One row for the merged pairs of a bucket, one for each page and one for each bucket of contexts.
_MODEL = ("bucket bigint, counts binary, places binary, group_sizes binary, endings binary, word_sizes binary, deals binary, "
          "page bigint, pairs binary, dealt bigint, keys binary, totals binary")
#: One row for the seats of a bucket and one for each bucket of contexts.
_SEATED = "bucket bigint, low binary, middle binary, high binary, dealt bigint, totals binary"
_TOTALS = "bucket bigint, dealt bigint, totals binary"
_ANSWER = "page bigint, bucket bigint, scores binary, counts binary, n_words bigint, n_tokens bigint"
_SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 as all their lowest bytes, then all the next ones, as many as the largest needs."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers).astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view(np.int64).ravel()


def _all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack, column.to_pylist())])


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _sum(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, heads) if len(heads) else values[:0]


def _sizes(heads: np.ndarray, n: int) -> np.ndarray:
    return np.diff(np.append(heads, n))


class Pairs:
    """Distinct pairs of word and context, in order, and the place of every given pair among them."""

    def __init__(self, words: np.ndarray, word: np.ndarray, contexts: np.ndarray, context: np.ndarray):
        """Pair ``i`` is ``words[word[i]]`` after ``contexts[context[i]]``; both lists are sorted."""
        pairs, self.place = np.unique(word << 32 | context, return_inverse=True)
        self.words, self.contexts = words, contexts
        self.word, self.context = pairs >> 32, pairs & 0xFFFFFFFF

    def __len__(self) -> int:
        return len(self.word)


def tokens(texts: pa.Array) -> tuple[Pairs, np.ndarray]:
    """Pairs of some texts, each closed by an end, and the texts' bounds among all tokens."""
    words = Words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    fold = lambda b: np.where((b >= 65) & (b <= 90), b + np.uint64(32), b)
    ending = mix(fold(last) << np.uint64(8) | fold(before)) % np.uint64(ENDINGS - 1) + np.uint64(1)
    bounds = words.first + np.arange(len(words.first))
    hashes, following = np.full(bounds[-1], _END, np.uint64), np.full(bounds[-1], _START, np.uint64)
    at = np.arange(len(words)) + words.documents()
    hashes[at], following[at] = words.hashes, ending << _SHIFT | words.hashes >> np.uint64(22)
    distinct, word = np.unique(hashes, return_inverse=True)
    # Every word is the context of the next one, and an end that of the next text's first.
    gives = np.empty(len(distinct), np.uint64)
    gives[word] = following
    contexts, context = np.unique(gives, return_inverse=True)
    return Pairs(distinct, word, contexts, np.roll(context[word], 1)), bounds


def _by_word(words: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of every word; it rises with the hash."""
    return ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _by_context(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _count(key: tuple, docs: pa.Table, buckets: int) -> pa.Table:
    """Distinct pairs of a page by bucket, with their number in texts to learn from."""
    pairs, bounds = tokens(docs["text"].combine_chunks())
    learnt = np.repeat(~docs["held_out"].to_numpy(), np.diff(bounds))
    counts = np.bincount(pairs.place[learnt], minlength=len(pairs))
    heads = _heads(pairs.word)
    sizes = _sizes(heads, len(pairs))
    cuts = np.searchsorted(_by_word(pairs.words, buckets), np.arange(buckets + 1))
    at = np.append(heads, len(pairs))[cuts]
    contexts = pairs.contexts[pairs.context]
    return _table([{"bucket": i, "page": key[0].as_py(), "words": pack(pairs.words[a:b]), "sizes": pack(sizes[a:b]),
                    "contexts": pack(contexts[c:d]), "counts": pack(counts[c:d])}
                   for i, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], at, at[1:])) if b > a], _PAIRS)


def _merge(key: tuple, table: pa.Table, buckets: int) -> pa.Table:
    """One bucket's pairs of all pages."""
    bucket = key[0].as_py()
    words, word = np.unique(_all(table["words"]).view(np.uint64), return_inverse=True)
    contexts, context = np.unique(_all(table["contexts"]).view(np.uint64), return_inverse=True)
    pairs = Pairs(words, np.repeat(word, _all(table["sizes"])), contexts, context)
    counts = np.bincount(pairs.place, _all(table["counts"]), len(pairs)).astype(np.int64)
    # Totals are numbered as the buckets of contexts will tell them.
    keys = np.concatenate([np.arange(_COMMON, dtype=np.uint64), contexts])
    dealt = _by_context(keys, buckets)
    order = np.argsort(dealt, kind="stable")
    number = np.empty(len(keys), np.int64)
    number[order] = np.arange(len(keys))
    ending = (contexts >> _SHIFT).astype(np.int64)[pairs.context]
    groups = _heads(pairs.word, ending)
    per_word = _sizes(_heads(pairs.word[groups]), len(groups))
    row = {"bucket": bucket, "counts": pack(counts), "places": pack(number[pairs.context + _COMMON]), "endings": pack(ending[groups]),
           "group_sizes": pack(_sizes(groups, len(pairs))), "word_sizes": pack(per_word), "deals": pack(np.bincount(dealt, minlength=buckets))}
    seats = Seats(row)
    customers = np.bincount(seats.place, counts, len(keys)).astype(np.int64)
    customers[number[[_WORDS, _TOKENS]]] = (seats.word_counts() > 0).sum(), counts.sum()
    ends = np.cumsum([len(unpack(x)) for x in table["contexts"].to_pylist()])
    pages = [{"bucket": bucket, "page": page, "pairs": pack(np.diff(place, prepend=0))}
             for page, place in zip(table["page"].to_pylist(), np.split(pairs.place, ends[:-1]))]
    known = [x | {"keys": pack(part)} for x, part in zip(seats.deal(customers), seats.split(keys[order]))]
    return _table([row, *pages, *known], _MODEL)


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``counts`` customers of one dish take, seated one after another.

    A customer opens a table with weight ``pull`` and joins one with the number
    already seated less the tables' discounts.  After the first 32 customers
    the next one to open a table is drawn at once.
    """
    tables, seated = np.minimum(counts, 1), 1
    left = np.flatnonzero(counts > 1)
    while len(left) and seated < 32:
        chance = pull[left] / (pull[left] + seated - discount * tables[left])
        tables[left] += rng.random(len(left)) < chance
        seated += 1
        left = left[counts[left] > seated]
    here = np.full(len(left), float(seated))
    while len(left):
        free = here - discount * tables[left]
        with np.errstate(over="ignore"):
            here += np.maximum(1, np.ceil(free * (rng.random(len(left)) ** (-1 / np.maximum(pull[left], 1e-12)) - 1)))
        inside = here <= counts[left]
        left, here = left[inside], here[inside]
        tables[left] += 1
    return tables


class Seats:
    """Pairs of one bucket, grouped by word and ending, in all restaurants."""

    def __init__(self, row: dict):
        self.bucket = row["bucket"]
        self.counts, self.place, self.endings = (unpack(row[c]) for c in ("counts", "places", "endings"))
        self.per_ending, self.per_word, self.deals = (unpack(row[c]) for c in ("group_sizes", "word_sizes", "deals"))
        self.by_ending, self.by_word = _starts(self.per_ending), _starts(self.per_word)

    def word_counts(self) -> np.ndarray:
        return _sum(_sum(self.counts, self.by_ending), self.by_word)

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """``values`` of all totals by the buckets of contexts that have any."""
        return [x for x in np.split(values, np.cumsum(self.deals)[:-1]) if len(x)]

    def deal(self, totals: np.ndarray) -> list[dict]:
        return [{"bucket": self.bucket, "dealt": int(dealt), "totals": pack(part)}
                for dealt, part in zip(np.flatnonzero(self.deals), self.split(totals))]

    def parents(self, middle: np.ndarray, high: np.ndarray, low: np.ndarray, totals: np.ndarray, even: float) -> tuple[np.ndarray, np.ndarray]:
        """Probability of words after every ending, and in the root, from a sweep's tables."""
        above = _sum(middle, self.by_word)
        root = (above - DISCOUNT[2] * high + (STRENGTH[2] + DISCOUNT[2] * totals[_ROOT]) * even) / (
            STRENGTH[2] + totals[_TABLES:_TABLES + ENDINGS].sum())
        served = _sum(low, self.by_ending)
        ending = (served - DISCOUNT[1] * middle + (STRENGTH[1] + DISCOUNT[1] * totals[_TABLES + self.endings]) * np.repeat(root, self.per_word)
                  ) / (STRENGTH[1] + totals[_CUSTOMERS + self.endings])
        return ending, root

    def sweep(self, k: int, before: np.ndarray, ending: np.ndarray, root: np.ndarray, even: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables by pair, by word and ending, and by word, seated anew under the totals ``before``."""
        rng = np.random.default_rng([17, self.bucket, k])
        low = seat(self.counts, (STRENGTH[0] + DISCOUNT[0] * before[self.place]) * np.repeat(ending, self.per_ending), DISCOUNT[0], rng)
        middle = seat(_sum(low, self.by_ending), (STRENGTH[1] + DISCOUNT[1] * before[_TABLES + self.endings])
                      * np.repeat(root, self.per_word), DISCOUNT[1], rng)
        above = _sum(middle, self.by_word)
        high = seat(above, np.full(len(above), (STRENGTH[2] + DISCOUNT[2] * before[_ROOT]) * even), DISCOUNT[2], rng)
        return low, middle, high

    def tables(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Tables of every context, and what the restaurants above them seated."""
        totals = np.bincount(self.place, low, self.deals.sum()).astype(np.int64)
        totals[_TABLES:_TABLES + ENDINGS] = np.bincount(self.endings, middle, ENDINGS)
        totals[_CUSTOMERS:_CUSTOMERS + ENDINGS] = np.bincount(self.endings, _sum(low, self.by_ending), ENDINGS)
        totals[_ROOT] = high.sum()
        return totals


def _history(told: pa.Table) -> tuple[dict[int, np.ndarray], dict[int, tuple]]:
    """Totals and seats by sweep; sweep 0 has the customers' numbers and no seats."""
    totals, seats = {}, {}
    for row in told.sort_by([("step", "ascending"), ("dealt", "ascending")]).to_pylist():
        if row["low"] is None:
            totals.setdefault(row["step"], []).append(unpack(row["totals"]))
        else:
            seats[row["step"]] = tuple(unpack(row[c]) for c in ("low", "middle", "high"))
    return {step: np.concatenate(parts) for step, parts in totals.items()}, seats


def _sweep(key: tuple, model: pa.Table, told: pa.Table, step: int) -> pa.Table:
    """Seat a bucket once more; returns its seats and its share of all totals."""
    seats = Seats(model.to_pylist()[0])
    totals, earlier = _history(told)
    even = 1 / (totals[0][_WORDS] + 1)
    if step == 1:
        before = totals[0] // 2
        before[:_COMMON] = 0
        ending, root = np.full(len(seats.by_ending), even), np.full(len(seats.by_word), even)
    else:
        before = totals[step - 1]
        low, middle, high = earlier[step - 1]
        ending, root = seats.parents(middle, high, low, before, even)
    low, middle, high = seats.sweep(step, before, ending, root, even)
    row = {"bucket": seats.bucket, "low": pack(low), "middle": pack(middle), "high": pack(high)}
    return _table([row, *seats.deal(seats.tables(low, middle, high))], _SEATED)


def _add(key: tuple, known: pa.Table, sent: pa.Table) -> pa.Table:
    """Totals of a bucket of contexts, for every bucket of words that knows some of them."""
    known, sent = known.sort_by("bucket"), sent.sort_by("bucket")
    parts = [unpack(x) for x in known["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(place, _all(sent["totals"]), len(keys)).astype(np.int64)
    return _table([{"bucket": bucket, "dealt": key[0].as_py(), "totals": pack(totals[at])}
                   for bucket, at in zip(known["bucket"].to_pylist(), np.split(place, np.cumsum([len(x) for x in parts])[:-1]))], _TOTALS)


def _answer(key: tuple, model: pa.Table, told: pa.Table) -> pa.Table:
    """Log10 probability of every page's pairs, and the count of its words."""
    rows = model.to_pylist()
    seats = Seats(next(row for row in rows if row["page"] is None))
    totals, seated = _history(told)
    n_words, n_tokens = totals[0][[_WORDS, _TOKENS]].tolist()
    chance = np.zeros(len(seats.counts))
    for step in range(BURN_IN + 1, SWEEPS + 1):
        (low, middle, high), now = seated[step], totals[step]
        ending, _ = seats.parents(middle, high, low, now, 1 / (n_words + 1))
        chance += seats.counts - DISCOUNT[0] * low + (STRENGTH[0] + DISCOUNT[0] * now[seats.place]) * np.repeat(ending, seats.per_ending)
    scores = np.log10(chance / (SWEEPS - BURN_IN) / (STRENGTH[0] + totals[0][seats.place])).astype(np.float32).view(np.uint32)
    word = np.repeat(np.repeat(np.arange(len(seats.by_word)), seats.per_word), seats.per_ending)
    counts, out = seats.word_counts(), []
    for row in rows:
        if row["page"] is not None:
            at = np.cumsum(unpack(row["pairs"]))
            own = word[at]
            out.append({"page": row["page"], "bucket": seats.bucket, "scores": pack(scores[at]), "counts": pack(counts[own[_heads(own)]]),
                        "n_words": n_words, "n_tokens": n_tokens})
    return _table(out, _ANSWER)


def _score(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
    pairs, bounds = tokens(docs["text"].combine_chunks())
    answers = answers.sort_by("bucket")
    score = _all(answers["scores"]).astype(np.uint32).view(np.float32).astype(float)[pairs.place]
    count = _all(answers["counts"])[pairs.word][pairs.place]
    n_words, trained = answers["n_words"][0].as_py(), answers["n_tokens"][0].as_py()
    base = np.log10((count + 0.1) / (trained + 0.1 * (n_words + 1)))
    total = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
    return pa.table([docs["doc_id"], docs["held_out"], pa.array(np.diff(bounds)), total((count > 0).astype(np.int64)),
                     pa.array(np.full(docs.num_rows, trained)), total(base), total(score)], [x.split()[0] for x in _SCORES.split(", ")])


def _probabilities(docs: DataFrame, buckets: int) -> DataFrame:
    """Every page's answers, after all sweeps."""
    with step_tables(docs.sparkSession) as keep:
        pairs = docs.select("page", "text", "held_out").groupBy("page").applyInArrow(
            lambda key, table: _count(key, table, buckets), _PAIRS)
        model = keep(pairs.groupBy("bucket").applyInArrow(lambda key, table: _merge(key, table, buckets), _MODEL))
        merged = model.where("counts is not null").select("bucket", "counts", "places", "group_sizes", "endings", "word_sizes", "deals")
        known = model.where("keys is not null")
        keys, sent = known.select("dealt", "bucket", "keys"), known.select("dealt", "bucket", "totals")
        totals, seats = [], []
        for step in range(SWEEPS + 1):
            if step:
                told = totals[-1] if step == 1 else totals[0].where("dealt = 0").unionByName(totals[-1])
                told = told.unionByName(seats[-1], allowMissingColumns=True) if seats else told.withColumn("low", F.lit(None).cast("binary"))
                seated = keep(merged.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(
                    partial(_sweep, step=step), _SEATED))
                seats.append(seated.where("low is not null").select("bucket", "low", "middle", "high", F.lit(step).alias("step")))
                sent = seated.where("low is null").select("dealt", "bucket", "totals")
            totals.append(keep(keys.groupBy("dealt").cogroup(sent.groupBy("dealt")).applyInArrow(_add, _TOTALS)).withColumn("step", F.lit(step)))
        told = seats[BURN_IN]
        for table in [*seats[BURN_IN + 1:], totals[0], *totals[BURN_IN + 1:]]:
            told = told.unionByName(table, allowMissingColumns=True)
        asked = merged.unionByName(model.where("page is not null").select("bucket", "page", "pairs"), allowMissingColumns=True)
        return saved(asked.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(_answer, _ANSWER), "word-scores")


def scored(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs(doc_id, text, ...)``.

    The model learns from documents whose crc32 of the doc_id, written as text,
    is no multiple of 10.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-0.1 word frequencies) and ``score`` (this model).  A-Z
    count as lower case.  A null text is empty and has only its end; a null
    doc_id counts as empty text; repeated rows count and are scored repeatedly.
    """
    number = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, pages = 1 + size // BUCKET_BYTES, 1 + size // PAGE_BYTES
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", (F.crc32(number) % 10 == 0).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(pages)).alias("page"))
    return docs.groupBy("page").cogroup(_probabilities(docs, buckets).groupBy("page")).applyInArrow(_score, _SCORES)
