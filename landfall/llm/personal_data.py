"""Personal data in texts, also where it is disguised.

Plain e-mail and IP addresses, card and phone numbers are found by patterns. Then the text
passes through transducers that undo common disguises: letters from other scripts that look
Latin, numbers spelled out digit by digit, "at" and "dot" in place of signs. They keep the
source position of every character they write, so what is found in the plain version is
reported where it stands in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

#: Letters that look like a Latin one, each before its double.
LOOKALIKES = ("аa вb сc ԁd еe һh іi јj ӏl мm оo рp ԛq ѕs тt уy хx "
              "АA ВB СC ЕE НH ІI ЈJ КK МM ОO РP ЅS ТT УY ХX "
              "αa εe ιi κk νv οo ρp υu χx ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX")
#: Digits as spelled in English, German, French and Spanish.
DIGITS = ("zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
          "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
          "eight acht huit ocho", "nine neun neuf nueve")
_VALUE = {word: str(i) for i, words in enumerate(DIGITS) for word in words.split()}
_PLAIN = {ord(a): b for a, b in LOOKALIKES.split()} | {
    c: p for c in [*range(0xFF01, 0xFF5F), 0xFE52, 0xFE6B, 0x2024, *range(0x1D7CE, 0x1D800)]
    if len(p := unicodedata.normalize("NFKC", chr(c))) == 1}

_DIGIT = "(?:" + "|".join(sorted(_VALUE, key=len, reverse=True)) + "|[0-9])"
# white space before a disguise is taken from its first character on, so a long gap is read once
_DISGUISE = re.compile(
    r"(?P<at>(?:(?<!\s)\s+)?[\[({<]\s*(?:at|@|arroba)\s*[\])}>]\s*"
    r"|(?<=\w)\s+(?:at|arroba)\s+(?=[\w-]+(?:\s+|\s*[\[({<]\s*)(?:dot|punkt|point|punto)\b))"
    r"|(?P<dot>(?:(?<!\s)\s+)?[\[({<]\s*(?:dot|\.|punkt|point|punto)\s*[\])}>]\s*|(?<=\w)\s+(?:dot|punkt|point|punto)\s+(?=\w))"
    rf"|(?P<digits>(?:\bplus[\s-]+|\+\s*)?\b{_DIGIT}(?:[\s-]+{_DIGIT}){{8,18}}\b)", re.IGNORECASE)
#: A text with none of these holds no disguise but look-alikes; whatever _DISGUISE matches has one.
_HINT = re.compile(r"[\[({<]\s*(?:at|@|arroba|dot|\.|punkt|point|punto)|\s(?:dot|punkt|point|punto)\b"
                   rf"|\b{_DIGIT}(?:[\s-]+{_DIGIT}){{8}}", re.IGNORECASE)


def _digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(position of the kind in KINDS, start, end) of undisguised personal data, in that order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        # any shorter start would fail on the same domain
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            last = match.end()
            found.append((0, start, last))
        at = text.find("@", max(last, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def undisguise(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, and where its pieces start in it and in the source; None if plain.

    Each piece is either copied character for character or stands for one disguise.
    """
    try:
        text.encode("latin-1")
        same = text
    except UnicodeEncodeError:
        same = text.translate(_PLAIN)
    out, ours, source, length, last = [], [], [], 0, 0

    def write(piece: str, start: int) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            ours.append(length)
            source.append(start)
            length += len(piece)

    if _HINT.search(same):
        for m in _DISGUISE.finditer(same):
            write(same[last:m.start()], last)
            last = m.end()
            if m["digits"]:
                words = re.findall(_DIGIT, m[0], re.IGNORECASE)
                number = "".join(_VALUE.get(w.lower(), w) for w in words)
                if m[0].strip().isascii() and not re.search("[a-z]", m[0], re.IGNORECASE):
                    write(m[0], m.start())
                else:
                    write(number if len(number) > 12 and luhn(number) else "+" + number, m.start())
            else:
                write("@" if m["at"] else ".", m.start())
    if same == text and not last:
        return None
    write(same[last:], last)
    return "".join(out), ours, source


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that only show without disguises, in source positions; none lies within a plain one."""
    undone = undisguise(text)
    if not undone:
        return []
    clean, ours, source = undone
    ends = [*source[1:], len(text)]

    def back(at: int, end: bool) -> int:
        i = bisect_right(ours, at - end) - 1
        width = (ours[i + 1] if i + 1 < len(ours) else len(clean)) - ours[i]
        if width == ends[i] - source[i]:
            return source[i] + at - ours[i]
        return ends[i] if end else source[i]

    def inside_plain(kind: int, start: int, end: int) -> bool:
        # plain spans are sorted by kind, then start, and those of a kind never overlap
        i = bisect_right(plain, (kind, start, len(text))) - 1
        return i >= 0 and plain[i][0] == kind and end <= plain[i][2]

    mapped = [(kind, back(a, False), back(b, True)) for kind, a, b in plain_spans(clean)]
    return [s for s in mapped if not inside_plain(*s)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, plain and disguised spans (kind, start, end) of every document.

    kind is a position in KINDS; positions count characters, ends are exclusive. A null or
    empty text has no spans; repeated rows are scanned each.
    """
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
    spans = "array<struct<kind:int,start:int,end:int>>"

    def start():
        def listed(found):
            return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)

        def compute(texts):
            plain = [plain_spans(t) for t in texts]
            return [listed(plain), listed([disguised_spans(t, p) for t, p in zip(texts, plain)])]
        return compute

    return map_texts(docs, ["doc_id"], f"plain {spans}, disguised {spans}", start)
