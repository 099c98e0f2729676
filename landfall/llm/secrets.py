"""Secrets in texts, found by patterns and by tests of randomness.

Keys and passwords in known forms are found by patterns. Other secrets look like long words
without meaning, so every long run of key characters is put to a battery of tests under the
encoding it seems to have (hex, base32, lower case or base64): a chi-squared test that all
symbols are equally frequent, a runs test and a test of serial correlation. A random string
passes all three. So does many a short ordinary word. Each run is therefore also weighed: how
much likelier is it as a random string of its encoding than as ordinary text, which has
frequent and rare letters and seldom changes between letters, digits and signs? Ordinary
text reaches a ratio of r with a chance of 1/r at most. With that bound the expected share of
false reports is held down for each encoding and length, against all runs of like length in
the corpus (the step-up procedure of Benjamini and Hochberg).

Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import stored

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
#: Takes the place of what the patterns above found; no text may hold this character.
BLANK = "\ufdd0"
#: A run that touches such a place belongs to what stood there.
LONG_RUN = f"(?<![A-Za-z0-9+/_{BLANK}-])[A-Za-z0-9+/_-]{{20,}}+(?!{BLANK})"
KINDS = ("assign", "access", "hex", "random")
#: Encodings by the form of a run, with their symbols; the first that fits is taken.
ENCODINGS = (
    ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Letters a to z in 10,000 letters of English, German, French, Spanish, Polish and Finnish text.
LETTERS = (
    (817, 149, 278, 425, 1270, 223, 202, 609, 697, 15, 77, 403, 241, 675, 751, 193, 10, 599, 633, 906, 276, 98, 236, 15, 197, 7),
    (652, 189, 273, 508, 1640, 166, 301, 458, 655, 27, 142, 344, 253, 978, 259, 67, 2, 700, 727, 615, 417, 85, 192, 3, 4, 113),
    (764, 90, 326, 367, 1472, 107, 87, 74, 753, 61, 7, 546, 297, 710, 580, 252, 136, 669, 795, 724, 631, 184, 5, 43, 13, 33),
    (1153, 222, 402, 501, 1218, 69, 177, 70, 625, 49, 1, 497, 316, 671, 868, 251, 88, 687, 798, 463, 293, 114, 2, 22, 101, 47),
    (1050, 174, 390, 373, 735, 14, 173, 102, 833, 184, 275, 256, 252, 624, 667, 245, 0, 524, 522, 248, 206, 1, 581, 0, 321, 485),
    (1222, 28, 28, 104, 797, 19, 39, 185, 1082, 204, 497, 576, 320, 883, 561, 184, 1, 287, 786, 875, 501, 225, 9, 3, 175, 5),
)
#: Share of letters in ordinary text that follow no language, as in names and abbreviations.
ODD_LETTERS = 0.1
#: Chance that the next character of ordinary text is of another kind: small, capital, digit or sign.
KIND_CHANGES = 0.125
#: Steps of the likelihood ratio by which reports are counted: a quarter of a power of ten.
STEPS = 60
#: Matches whose positions are summed at a time.
CHUNK = 128


def _named(**values: Column) -> Column:
    """A struct whose field names survive inside nested functions."""
    return F.named_struct(*(x for name, v in values.items() for x in (F.lit(name), v)))


def _gaps(text: Column, pattern: str) -> Column:
    """(gap, hit) pairs: each match with the text before it; the last pair has the rest and no hit."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, text) of every match, leftmost first, in characters with ends exclusive.

    The texts between matches and the matches alternate, so their lengths give the positions.
    They are summed in chunks first, since each step of a sum copies the positions before it.
    """
    kind = "array<struct<start:int,end:int,text:string>>"
    none = F.expr(f"cast(array() as {kind})")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        return _named(at=end, spans=F.concat(done["spans"], F.array(_named(start=start, end=end, text=x["hit"]))))

    def join(done: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: _named(start=s["start"] + done["at"], end=s["end"] + done["at"],
                                                             text=s["text"]))
        return _named(at=done["at"] + chunk["at"], spans=F.concat(done["spans"], F.array(moved)))

    def listed(pairs: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / CHUNK).cast("int")),
                             lambda k: F.aggregate(F.slice(pairs, k * CHUNK + 1, F.lit(CHUNK)),
                                                   _named(at=F.lit(0), spans=none), step))
        return F.flatten(F.aggregate(chunks, _named(at=F.lit(0), spans=F.expr(f"cast(array() as array<{kind}>)")),
                                     join, lambda done: done["spans"]))

    hits = F.filter(_gaps(text, pattern), lambda x: x["hit"].isNotNull())
    return F.when(text.rlike(pattern), F.transform(F.array(hits), listed)[0]).otherwise(none)


def _blanked(text: Column, pattern: str, counts: Callable[[Column], Column]) -> Column:
    """The text with BLANK in place of every character of the matches that ``counts`` accepts."""
    pieces = F.transform(_gaps(text, pattern), lambda x: F.concat(x["gap"], F.coalesce(
        F.when(counts(x["hit"]), F.repeat(F.lit(BLANK), F.length(x["hit"]))), x["hit"], F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def _spans(matches: Column, rank: int) -> Column:
    return F.transform(matches, lambda m: _named(start=m["start"], rank=F.lit(rank), end=m["end"]))


def _text_digits(run: Column) -> Column:
    """Minus the decimal logarithm of a run's chance as ordinary text, in the language that fits best."""
    size = F.length(run)
    small = F.lower(run)
    letters = F.transform(F.split(F.lit(string.ascii_lowercase), ""),
                          lambda c: size - F.length(F.replace(small, c, F.lit(""))))

    def spelled(frequencies: tuple[int, ...]) -> Column:
        chances = [(1 - ODD_LETTERS) * f / sum(frequencies) + ODD_LETTERS / 26 for f in frequencies]
        weights = F.array(*(F.lit(-math.log10(p)) for p in chances))
        return F.aggregate(F.zip_with(letters, weights, lambda n, w: n * w), F.lit(0.0), lambda a, v: a + v)

    digits = size - F.length(F.regexp_replace(run, "[0-9]", ""))
    signs = size - F.length(F.regexp_replace(run, "[+/]", ""))
    changes = F.length(F.regexp_replace(run, "[a-z]+|[A-Z]+|[0-9]+|[+/]+", "x")) - 1
    return (F.least(*map(spelled, LETTERS)) + digits + signs * math.log10(2) + math.log10(4)
            - changes * math.log10(KIND_CHANGES / 3) - (size - 1 - changes) * math.log10(1 - KIND_CHANGES))


def _with(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct that is worked out once, however often ``use`` mentions its fields."""
    return F.transform(F.array(values), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def _tests(run: Column) -> Column:
    """Statistics of one run: symbols of its encoding, length class, random (passes the battery), step of its ratio."""
    symbols = F.coalesce(*(F.when(run.rlike(form), F.lit(s)) for form, s in ENCODINGS if form),
                         F.lit(ENCODINGS[-1][1]))
    plain = F.when(F.length(symbols) == 16, F.lower(run)).otherwise(F.translate(run, "-_", "+/"))

    def coded(x: Column) -> Column:
        return _named(s=x["s"], of=x["of"], n=F.length(x["s"]).cast("double"), k=F.length(x["of"]).cast("double"),
                      codes=F.transform(F.split(x["s"], ""), lambda c: F.instr(x["of"], c) - F.lit(1)))

    def summed(x: Column) -> Column:
        return _named(x=x, mean=_total(x["codes"]) / x["n"],
                      high=_total(F.transform(x["codes"], lambda c: (c >= x["k"] / 2).cast("double"))))

    return _with(_named(s=plain, of=symbols), lambda x: _with(coded(x), lambda y: _with(summed(y), _battery)))


def _battery(sums: Column) -> Column:
    x, mean, high = sums["x"], sums["mean"], sums["high"]
    n, k, codes = x["n"], x["k"], x["codes"]
    squares = _total(F.transform(F.split(x["of"], ""),
                                 lambda c: F.pow(F.length(x["s"]) - F.length(F.replace(x["s"], c, F.lit(""))), F.lit(2))))
    chi = k / n * squares - n
    free = k - 1
    chi_z = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    size = F.size(codes)
    neighbours = lambda f: F.zip_with(F.slice(codes, F.lit(1), size - 1), F.slice(codes, F.lit(2), size - 1), f)
    mixed = 2 * high * (n - high)
    runs = 1 + _total(neighbours(lambda a, b: ((a >= k / 2) != (b >= k / 2)).cast("double")))
    runs_z = F.when(mixed > n, (runs - 1 - mixed / n) / F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))).otherwise(9.0)
    spread = _total(F.transform(codes, lambda c: (c - mean) * (c - mean)))
    serial_z = F.when(spread > 0, _total(neighbours(lambda a, b: (a - mean) * (b - mean))) / spread * F.sqrt(n)) \
        .otherwise(9.0)
    ratio = _text_digits(x["s"]) - n * F.log10(k)
    return _named(symbols=k.cast("int"), length_class=F.floor(F.log2(n)).cast("int"),
                  random=(chi_z < 2.6) & (F.abs(runs_z) < 2.9) & (F.abs(serial_z) < 2.9),
                  step=F.greatest(F.least(F.floor(4 * ratio), F.lit(STEPS)), F.lit(0)).cast("int"))


def _least_steps(runs: DataFrame, false_share: float) -> dict[tuple[int, int], int]:
    """The step from which runs are reported, by symbols and length class; at most 4 x 31 classes of 61 steps."""
    found: dict[tuple[int, int], int] = {}
    tested: Counter[int] = Counter()
    passed: dict[tuple[int, int], dict[int, int]] = {}
    for symbols, c, step, n, random in (runs.groupBy("symbols", "length_class", "step")
                                        .agg(F.count("*"), F.count_if("random")).collect()):
        tested[c] += n
        passed.setdefault((symbols, c), {})[step] = random
    for key, steps in passed.items():
        reported = 0
        for step in sorted(steps, reverse=True):
            reported += steps[step]
            # any ordinary run of this length could have come out in this encoding
            if reported and tested[key[1]] * math.pow(10, -step / 4) <= false_share * reported:
                found[key] = step
    return found


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """doc_id and spans (start, rank, end) of every document's secrets, by start, then rank.

    rank is the position of the span's kind in KINDS; positions count characters, ends are
    exclusive. Spans of kind random never overlap others. A null or empty text has none;
    repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 1)) >= 6
    assigned = F.filter(_matches(text, ASSIGNED), lambda m: long_enough(m["text"]))
    base = F.concat(_spans(assigned, 0), _spans(_matches(text, ACCESS), 1), _spans(_matches(text, HEX), 2))
    rest = _blanked(text, ASSIGNED, long_enough)
    for pattern in (ACCESS, HEX):
        rest = _blanked(rest, pattern, lambda hit: hit.isNotNull())
    runs = F.transform(_matches(F.col("rest"), LONG_RUN), lambda m: _named(
        start=m["start"], end=m["end"], test=_tests(m["text"])))
    scanned = stored(docs.select("doc_id", base.alias("base"), F.explode(F.array(rest)).alias("rest"))
                     .select("doc_id", "base", runs.alias("runs")), "secret-candidates")
    least = _least_steps(scanned.select(F.explode("runs").alias("r")).select("r.test.*"), false_share)

    def reported(test: Column) -> Column:
        return F.lit(False) if not least else test["random"] & F.coalesce(*(
            F.when((test["symbols"] == symbols) & (test["length_class"] == c), test["step"] >= step)
            for (symbols, c), step in least.items()), F.lit(False))

    secret = F.filter("runs", lambda r: reported(r["test"]))
    return scanned.select("doc_id", F.array_sort(F.concat("base", _spans(secret, 3))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
