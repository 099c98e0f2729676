"""Language identification in two steps: the family first, then the language within it.

Both steps use linear support vector machines over hashed letter n-grams of the whole text: one
per family against all others, then one per pair of languages of the family. Closely related
languages share most n-grams, so a separator of just two of them weighs the few that differ.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import map_texts

UNDETERMINED = "und"
#: Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg mk sr hr sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
}
FEATURES = 2048
ROUNDS = 150


def family_of(lang: str) -> str:
    return next((f for f, codes in FAMILIES.items() if lang in codes.split()), lang)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str) -> np.ndarray | None:
    """Unit vector of the text's hashed 1-, 2- and 3-letter sequences; None without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return None
    one = np.where(letters, codes, 32).astype(np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
    grams = np.concatenate([one, two, three])
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    counts = np.sqrt(np.bincount(grams >> np.uint32(21), minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def _machines(x: np.ndarray, side: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weights of one linear SVM per column of ``side`` (squared hinge loss).

    A row is on side 1 or -1 of a machine, or at 0 takes no part; it weighs 1 / ``share``.
    """
    weight, ahead = (np.zeros((x.shape[1], side.shape[1]), np.float32) for _ in range(2))
    for i in range(ROUNDS if side.shape[1] else 0):
        short = np.maximum(0, 1 - side * (x @ ahead))
        step = ahead + 0.5 * (x.T @ (short * side / share[:, None])) - 1e-5 * ahead
        ahead = step + i / (i + 3) * (step - weight)
        weight = step
    return weight


def _against_rest(x: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """(classes, weights): one separator per class against all others."""
    classes, of = np.unique(labels, return_inverse=True)
    side = np.where(of[:, None] == np.arange(len(classes)), 1, -1).astype(np.float32)
    return classes.tolist(), _machines(x, side, np.bincount(of)[of] * len(classes))


def _against_each(x: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """(classes, weights): one separator per pair of classes, learned from the rows of these two."""
    classes, of = np.unique(labels, return_inverse=True)
    side = np.zeros((len(x), len(classes) * (len(classes) - 1) // 2), np.float32)
    for i, (a, b) in enumerate(combinations(range(len(classes)), 2)):
        side[of == a, i], side[of == b, i] = 1, -1
    return classes.tolist(), _machines(x, side, np.bincount(of)[of] * 2)


def _best(x: np.ndarray, separators) -> tuple[np.ndarray, np.ndarray]:
    """The class furthest on its own side for each row, and a softmax of its margin over the others."""
    classes, weight = separators
    margins = 4 * (x @ weight)
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return np.array(classes, object)[odds.argmax(axis=1)], odds.max(axis=1) / odds.sum(axis=1)


def _vote(x: np.ndarray, separators) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most of its pairs for each row, and its chance coupled from these pairs.

    Of classes with equally many wins the likelier one is taken.
    """
    classes, weight = separators
    beats = np.ones((len(x), len(classes), len(classes)))
    for margin, (a, b) in zip((x @ weight).T.astype(float), combinations(range(len(classes)), 2)):
        beats[:, a, b], beats[:, b, a] = 1 / (1 + np.exp(-8 * margin)), 1 / (1 + np.exp(8 * margin))
    chance = 1 / ((1 / beats).sum(axis=2) - (len(classes) - 1))
    best = ((beats > 0.5).sum(axis=2) + chance / 2).argmax(axis=1)
    return np.array(classes, object)[best], chance[np.arange(len(x)), best]


def train(docs: DataFrame, rows_per_language: int = 600) -> dict:
    """Fit the separators on a bounded sample of the rows of ``docs`` with a lang and a text.

    About ``rows_per_language`` documents of each language are taken, by a hash of doc_id.
    """
    known = docs.where("lang is not null and text is not null")
    counts = dict(known.groupBy("lang").count().collect())
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, rows_per_language / n))) \
        if counts else F.lit(None)
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(draw < share[F.col("lang")]) if counts else known.limit(0)

    def start():
        def compute(texts):
            found = [features(t) for t in texts]
            return [[None if f is None else f.tobytes() for f in found]]
        return compute

    rows = map_texts(sample, ["doc_id", "lang"], "x binary", start).where("x is not null").orderBy("doc_id").collect()
    if not rows:
        return {"families": None, "languages": {}}
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(len(rows), -1)
    langs = np.array([r["lang"] for r in rows])
    families = np.array([family_of(lang) for lang in langs])
    return {"families": _against_rest(x, families),
            "languages": {f: _against_each(x[families == f], langs[families == f]) for f in np.unique(families)}}


def predict(docs: DataFrame, model: dict, keep: list[str], prefix: str = "") -> DataFrame:
    """Columns ``keep`` of every document with lang_pred and its score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model saw no labelled row. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(texts):
            found = [features(t) if model["families"] else None for t in texts]
            at = np.array([i for i, f in enumerate(found) if f is not None], int)
            lang = np.full(len(texts), UNDETERMINED, object)
            score = np.zeros(len(texts))
            if len(at):
                x = np.stack([found[i] for i in at])
                families, sure = _best(x, model["families"])
                for family in set(families):
                    rows = families == family
                    lang[at[rows]], within = _vote(x[rows], model["languages"][family])
                    score[at[rows]] = sure[rows] * within
            return [lang.tolist(), score]
        return compute

    return map_texts(docs, keep, f"{prefix}lang_pred string, {prefix}score double", start)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training leaves out for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or a score below ``min_score``."""
    found = predict(docs, train(docs), docs.columns, prefix="_")
    return found.where((F.col("_lang_pred") != UNDETERMINED) & (F.col("_score") >= min_score)).select(*docs.columns)
