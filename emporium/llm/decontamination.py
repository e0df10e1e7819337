"""Find benchmark items in documents, even with other numbers, names or units.

Words become *templates*: numbers, names and units turn into placeholders of
their type, one for a whole number or name however it is written.  A capitalised word that opens a sentence may be a name or not, so
it is read both ways.  Windows of template words join by hash.  Along each
alignment of an item and a document, a value of the item should always stand
for the same value in the document; windows where it doesn't may match by
chance and don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text_arrays import Buffer, PrefixHashes, Words, buffers, byte_class, byte_values, mix, utf8, words

#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres mile miles inch inches foot feet yard yards "
    "gram grams pound pounds liter liters litre litres cent cents dollar dollars euro euros percent"
)
#: Words that open sentences and are no part of a name behind them.
OPENERS = (
    "a an and after as at before but by during each every for from given how if in it most no of on once one since so "
    "some suppose that the then there these this those to today two what when where which while who why with yesterday"
)
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
#: Benchmark windows sent to every task at once, 8 bytes each; a larger benchmark takes several passes.
WINDOWS_PER_PASS = 1 << 20
#: Windows whose readings a task holds at once.
WINDOWS_AT_ONCE = 1 << 16

LETTERS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ENDS_SENTENCE = byte_class(b".!?:\n")


@lru_cache(maxsize=4)
def _known_hashes(listed: str) -> np.ndarray:
    return np.sort(_split_words(next(buffers([listed.encode()]))).hashes)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _split_words(buffer: Buffer) -> Words:
    """Runs of letters and digits; each Chinese or Japanese character is a word, as no spaces part them."""
    found = words(buffer, byte_class(LETTERS), LOWER)
    data = buffer.data
    # These characters take three bytes in UTF-8, the first being E3 to E9.
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(alone):
        return found
    inside = byte_class(LETTERS)[data]
    cuts = np.union1d(np.r_[found.starts, alone, (alone + 3)], found.ends)
    starts, ends = cuts[:-1], cuts[1:]
    kept = inside[starts]
    starts, ends = starts[kept], ends[kept]
    hashes = mix(PrefixHashes(byte_values(1)[LOWER][buffer.data], 1).ranges(starts, ends))
    return Words(starts, ends, np.searchsorted(buffer.ends, starts, side="right"), hashes)


def _capitalised(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a word begins with a capital that isn't followed by another; Latin, Greek and Cyrillic ones count."""
    data = np.r_[data, np.zeros(3, np.uint8)]

    def capital(at: np.ndarray) -> np.ndarray:
        first, second = data[at], data[at + 1]
        plain = (first >= 65) & (first <= 90)
        latin = (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        greek = (first == 0xCE) & (second >= 0x91) & (second <= 0xA9)
        return plain | latin | greek | (first == 0xD0) & (second >= 0x80) & (second <= 0xAF)

    return capital(starts) & ~capital(starts + 1 + (data[starts] >= 0xC0))


def _joined(found: Words, with_next: np.ndarray) -> Words:
    """Words with those marked joined to the one behind them; their hashes give the whole one's."""
    if not with_next.any():
        return found
    firsts = np.flatnonzero(np.r_[True, ~with_next])
    place = np.arange(len(found.starts)) - np.repeat(firsts, np.diff(np.r_[firsts, len(found.starts)]))
    hashes = np.bitwise_xor.reduceat(np.where(place > 0, mix(found.hashes + place.astype(np.uint64)), found.hashes), firsts)
    return Words(found.starts[firsts], found.ends[np.r_[~with_next, True]], found.text[firsts], hashes)


def _templates(buffer: Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and template of each word, and whether it may be a name that opens a sentence.

    A number starts with a digit, and goes on behind a point or comma.  A unit
    follows a number.  A name is one or more words with one leading capital,
    within a sentence.
    """
    found, data = _split_words(buffer), buffer.data
    if not len(found.starts):
        return found.text, found.hashes, found.hashes.copy(), np.zeros(0, bool)
    digit = (data[found.starts] >= 48) & (data[found.starts] <= 57)
    between = np.where(found.starts[1:] - found.ends[:-1] == 1, data[found.ends[:-1]], 0)
    found = _joined(found, digit[1:] & digit[:-1] & ((between == 44) | (between == 46)))
    between = np.where(found.starts[1:] - found.ends[:-1] == 1, data[found.ends[:-1]], 0)
    capital = _capitalised(data, found.starts)
    named = capital & ~_among(found.hashes, _known_hashes(OPENERS))
    found = _joined(found, named[:-1] & capital[1:] & (between == 32) & (found.text[1:] == found.text[:-1]))
    starts, template = found.starts, found.hashes.copy()
    is_number = (data[starts] >= 48) & (data[starts] <= 57)
    ends = np.r_[0, np.cumsum(ENDS_SENTENCE[data])]
    begins = np.r_[True, (found.text[1:] != found.text[:-1]) | (ends[starts[1:]] > ends[found.ends[:-1]])]
    capitalised = _capitalised(data, starts)
    is_name = capitalised & ~begins
    is_unit = np.r_[False, is_number[:-1] & ~begins[1:]] & _among(found.hashes, _known_hashes(UNITS))
    template[is_name], template[is_unit], template[is_number] = NAME, UNIT, NUMBER
    return found.text, found.hashes, template, capitalised & begins


def _readings(template: np.ndarray, opener: np.ndarray, starts: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows at ``starts`` with every choice of their openers read as names.

    Yields starts, hashes, hashes without such names, and the choices as bits.
    Each reading keeps two words that aren't placeholders.
    """
    plain = PrefixHashes(template, 2).windows(width)
    change = PrefixHashes(np.where(opener, NAME - template, np.uint64(0)), 2)
    literal = np.r_[0, np.cumsum(template > NAME)]
    for first in range(0, len(starts), WINDOWS_AT_ONCE):
        at = starts[first : first + WINDOWS_AT_ONCE]
        left = literal[at + width] - literal[at]
        at, left = at[left >= 2], left[left >= 2]
        hashes, named = plain[at], np.zeros(len(at), np.int64)
        for i in range(width):
            more = np.flatnonzero(opener[at + i] & (left > 2))
            begin = at[more]
            renamed = hashes[more] + change.ranges(begin, begin + i + 1) - change.ranges(begin, begin + i)
            at, left = np.r_[at, begin], np.r_[left, left[more] - 1]
            hashes, named = np.r_[hashes, renamed], np.r_[named, named[more] | (1 << i)]
        yield at, mix(hashes).view(np.int64), mix(plain[at]).view(np.int64), named


def template_windows(texts: DataFrame, key: str, text: str, width: int, only: np.ndarray | None = None) -> DataFrame:
    """Windows of ``width`` template words, once for each reading of their openers.

    ``key``; ``at``; ``window``, the hash; ``plain``, the hash with openers as
    they are written; ``named``, whether any is read as a name; ``slots`` and
    ``places``, hashes and positions of replaced words.  A unit changes with
    its number, so a window that begins with a unit has the number before it
    as a slot too.  A window needs two words that aren't placeholders.
    ``only`` keeps windows with these hashes, sorted.
    """
    schema = f"`{key}` {dict(texts.dtypes)[key]}, at long, window long, plain long, named boolean, slots array<long>, places array<long>"
    names = [key, "at", "window", "plain", "named", "slots", "places"]
    offsets = np.arange(-1, width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buffer in buffers(utf8(batch[text])):
                number, hashes, template, opener = _templates(buffer)
                count = max(0, len(number) - width + 1)
                inside = np.flatnonzero(number[width - 1 :] == number[:count])
                for at, windows, plain, named in _readings(template, opener, inside, width):
                    if only is not None:
                        hit = _among(windows, only)
                        at, windows, plain, named = at[hit], windows[hit], plain[hit], named[hit]
                    near = at[:, None] + offsets
                    replaced = (template[near] <= NAME) | ((named[:, None] << 1 >> (offsets + 1) & 1) > 0)
                    replaced[:, 0] = template[at] == UNIT
                    ends = pa.array(np.r_[0, np.cumsum(replaced.sum(axis=1))], pa.int32())
                    first = np.searchsorted(number, number[at])
                    slots = pa.ListArray.from_arrays(ends, pa.array(hashes[near[replaced]].view(np.int64)))
                    places = pa.ListArray.from_arrays(ends, pa.array((near - first[:, None])[replaced]))
                    keys = batch[key].take(pa.array(buffer.first + number[at]))
                    columns = [keys, *map(pa.array, (at - first, windows, plain, named > 0)), slots, places]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return texts.select(key, text).mapInArrow(find, schema)


def fitting_windows(windows: list[dict], width: int) -> tuple[list[int], int]:
    """Windows of one alignment whose values fit together, and their longest run in words.

    A value of the item stands for what it is replaced by in most places.  If
    values contradict each other, windows with other replacements are left
    out, or else all that aren't verbatim, and a run must be in one piece.
    """
    meanings = defaultdict(lambda: defaultdict(set))
    certain = defaultdict(set)
    for window in windows:
        for place, item, document in zip(window["places"], window["slots"], window["theirs"], strict=True):
            meanings[item][document].add(place)
            if not window["named"]:
                certain[item].add(document)
    usual = set()
    for item, found in meanings.items():
        total = len(set().union(*found.values()))
        usual |= {(item, document) for document, places in found.items() if 2 * len(places) > total}
    pairs = [set(zip(window["slots"], window["theirs"], strict=True)) for window in windows]
    usually = [w for w, values in zip(windows, pairs, strict=True) if values <= usual]
    if all(len(found) == 1 for found in certain.values()):
        kept = {w["plain"] for w in usually} | {w["plain"] for w in windows if not w["named"]}
        return list(kept), len(kept) + width - 1 if kept else 0
    verbatim = [w for w, values in zip(windows, pairs, strict=True) if all(item == document for item, document in values)]
    kept = max(({w["plain"] for w in part} for part in (usually, verbatim)), key=len)
    longest = max(_longest_stretch({w["item_at"] for w in part}) for part in (usually, verbatim))
    return list(kept), longest + width - 1 if longest else 0


def _longest_stretch(positions: set[int]) -> int:
    """Most consecutive numbers among ``positions``."""
    longest = length = 0
    for at in sorted(positions):
        length = length + 1 if at - 1 in positions else 1
        longest = max(longest, length)
    return longest


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 5, least_share: float = 0.8, least_run: int = 13) -> DataFrame:
    """Pairs of document and benchmark item that it contains.

    An item (``item_id``, ``text``) is found if a document has at least
    ``least_share`` of its ``width``-word template windows, or so many windows
    along one alignment as ``least_run`` consecutive words have.  Returns
    ``doc_id``, ``item_id``, ``share`` and ``longest_run`` (in words).  Items
    and documents shorter than a window, NULL and empty texts never match,
    nor do passages of placeholders alone.  Repeated rows give one pair; rows
    without an id are ignored, as are other columns.
    """
    items = template_windows(benchmark.filter("item_id is not null"), "item_id", "text", width).distinct().checkpoint()
    totals = items.groupBy("item_id").agg(F.countDistinct("plain").alias("total"))
    documents = documents.filter("doc_id is not null")
    passes = [template_windows(documents, "doc_id", "text", width, only=hashes) for hashes in _passes(items)]
    if not passes:
        return totals.join(documents.select("doc_id").limit(0)).select("doc_id", "item_id", F.lit(0.0).alias("share"), F.lit(0).cast("long").alias("longest_run"))
    found = reduce(DataFrame.union, passes).select("doc_id", "at", "window", F.col("slots").alias("theirs")).checkpoint()
    needed = F.least(F.ceil(least_share * F.col("total")), F.lit(least_run - width + 1))
    telling = telling_windows(items, totals.select("item_id", (needed - 1).alias("spare")))
    candidates = found.select("doc_id", "window").distinct().join(telling, "window").select("doc_id", "item_id").distinct()
    match = F.struct("item_at", "plain", "named", "places", "slots", "theirs").alias("match")
    pairs = candidates.join(found, "doc_id").join(items.withColumnRenamed("at", "item_at"), ["item_id", "window"])
    pairs = pairs.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), match)
    aligned = pairs.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("match").alias("matches"))
    kinds = dict(aligned.dtypes)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = [fitting_windows(matches, width) for matches in batch["matches"].to_pylist()]
            windows, runs = pa.array([w for w, _ in fitting], pa.list_(pa.int64())), pa.array([run for _, run in fitting], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], windows, runs], ["doc_id", "item_id", "windows", "run"])

    fitting = aligned.mapInArrow(fit, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, windows array<long>, run long")
    found = fitting.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("windows"), F.max("run").alias("run"))
    share = F.col("windows") / F.col("total")
    run = F.col("run")
    return found.join(totals, "item_id").filter((share >= least_share) | (run >= least_run)).select("doc_id", "item_id", share.alias("share"), run.alias("longest_run"))


def _passes(items: DataFrame) -> Iterator[np.ndarray]:
    """Sorted window hashes of the benchmark, in parts of bounded size."""
    parts = items.select("window").distinct().count() // WINDOWS_PER_PASS + 1
    for part in range(parts):
        mine = items.select("window").distinct().filter(F.pmod(F.hash("window"), F.lit(parts)) == part)
        hashes = np.sort(mine.toPandas()["window"].to_numpy(np.int64))
        if len(hashes):
            yield hashes


def telling_windows(items: DataFrame, spare: DataFrame) -> DataFrame:
    """``item_id`` and ``window`` by which each item's documents are looked for.

    Windows that many items share, such as a usual way to open a question,
    would pair all those items with every document that has them.  An accepted
    document has more than ``spare`` different windows of its item, so that
    many may be left out, the most shared ones first, and it is still found.
    """
    items = items.select("item_id", "plain", "window").distinct()
    shared = items.groupBy("window").agg(F.countDistinct("item_id").alias("items"))
    each = items.join(shared, "window").groupBy("item_id", "plain").agg(F.max("items").alias("items"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("items"), "plain"))
    telling = each.withColumn("place", place).join(spare, "item_id").filter("items = 1 or place > spare")
    return items.join(telling.select("item_id", "plain"), ["item_id", "plain"]).select("item_id", "window")


def without_leaks(documents: DataFrame, leaks: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Documents that contain no benchmark item."""
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*(columns or documents.columns))


def leaked_items(spark, source: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_leaks(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
