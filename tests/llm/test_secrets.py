"""Secret patterns and the randomness tests. All credentials here are made up for the tests."""

import random
import string

from landfall.llm import secrets

SCHEMA = "doc_id bigint, text string, spans string"


def found(spark, rows):
    result = secrets.find_secrets(spark.createDataFrame(rows, SCHEMA))
    return {r[0]: r[1] for r in result.select("doc_id", secrets.spans_text(secrets.F.col("spans"))).collect()}


def test_patterns(spark):
    hexes = "0123456789abcdef" * 2
    rows = [(1, "é Password = 'hunter22' x"), (2, "token=abc token: abcdefg"), (3, f"AKIA{'A1' * 8} AKIASHORT {hexes}"),
            (4, "secret: token: abcdefgh"), (5, None), (6, ""), (7, "plain words " * 9000 + f"api_key={hexes}")]
    assert found(spark, [(*r, "") for r in rows]) == {
        1: "assign:2:22", 2: "assign:10:24", 3: "access:0:20,hex:31:63", 4: "", 5: "", 6: "",
        7: f"assign:108000:{108000 + 40},hex:108008:108040"}
    assert found(spark, []) == {}


def test_random_strings_stand_out_from_long_words(spark):
    draw = random.Random(5)
    syllables = "schaft keit ung ver ein lich tion and the ing ment que est ar".split()
    rows = []
    for i in range(150):
        words = ["".join(draw.choices(syllables, k=8)) for _ in range(3)]
        key = "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=44)) if i % 5 == 0 else "or" * 22
        rows.append((i, f"{' '.join(words)} {key}", ""))
    got = found(spark, rows)
    keys = [i for i in range(0, 150, 5)]
    caught = [i for i in keys if got[i] == f"random:{len(rows[i][1]) - 44}:{len(rows[i][1])}"]
    assert len(caught) >= 0.85 * len(keys)
    assert sum(bool(got[i]) for i in range(150) if i % 5) <= 3


def test_rare_keys_of_every_encoding_stand_out_from_many_ordinary_runs(spark):
    draw = random.Random(11)
    words = ("international verantwortung gesellschaft understanding responsabilidad developpement get user name "
             "index archive the and von para avec report data list value zeitung kraftwerk").split()

    def ordinary():
        some = draw.choices(words, k=draw.randrange(4, 9))
        number = "".join(draw.choices(string.digits, k=draw.randrange(20, 40)))
        day = f"20{draw.randrange(10, 30)}/{draw.randrange(10, 13)}/{draw.randrange(10, 29)}/"
        return draw.choice(["".join(some), "_".join(some).upper(), "".join(w.title() for w in some), number,
                            "/" + day + "-".join(some), "".join(some).upper(), "-".join(some) + f"-{number[:4]}"])

    kinds = [("0123456789ABCDEF", 32), ("0123456789ABCDEF", 64), (string.ascii_uppercase + "234567", 32),
             (string.ascii_lowercase, 32), (string.ascii_letters + string.digits + "+/", 20)]
    rows = [(i, " ".join(ordinary() for _ in range(10)), "") for i in range(2000)]
    keys = {}
    for i in range(50):
        symbols, size = kinds[i % 5]
        at = 40 * i
        keys[at] = (i % 5, f"random:0:{size}")
        rows[at] = (at, "".join(draw.choices(symbols, k=size)) + " " + rows[at][1], "")
    got = found(spark, rows)
    caught = [sum(span in got[i].split(",") for i, (k, span) in keys.items() if k == kind) for kind in range(5)]
    assert min(caught[:3] + caught[4:]) >= 8 and caught[3] >= 5, caught  # small letters differ least from words
    assert sum("random" in spans for i, spans in got.items() if i not in keys) <= 3


def test_long_runs_and_lists_take_time_by_their_length(spark):
    draw = random.Random(4)
    run = "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    hashes = " ".join("".join(draw.choices("0123456789abcdef", k=64)) for _ in range(16_000))
    keys = " ".join("".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(5_000))
    got = found(spark, [(1, run, ""), (2, hashes, ""), (3, keys, "")])
    assert got[1] in ("", "random:0:1000000")  # a battery lets one random run in a hundred go
    assert got[2].split(",") == [f"hex:{65 * i}:{65 * i + 64}" for i in range(16_000)]
    spans = [tuple(map(int, s.split(":")[1:])) for s in got[3].split(",")]
    assert len(spans) > 4_500 and all(a % 41 == 0 and b == a + 40 for a, b in spans)
