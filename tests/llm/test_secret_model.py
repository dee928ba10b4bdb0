"""What the secret model marks, on made-up strings that it was not trained on."""

import base64
import os
import random
import string

from siteload.llm import secret_scan

WORDS = (
    "section select server session setting share signal simple single sort source space stack start status storage store "
    "stream string style submit summary support symbol sync system table target task team template thread title token "
    "topic total trace transfer tree trigger unit update upload user valid value vector version video view visit watch "
    "week width window worker year zone market weather garden winter journey kitchen doctor bridge"
).split()


def made_up(rng):
    words = [rng.choice(WORDS) for _ in range(rng.randrange(4, 7))]
    data = rng.randbytes(30)
    name = {
        "snake": "_".join(words), "upper": "_".join(words).upper(), "camel": "".join(w.capitalize() for w in words), "path": "/".join(words),
        "dated": f"{rng.randrange(1995, 2030)}/{rng.randrange(1, 13):02d}/{rng.randrange(1, 29):02d}/{'-'.join(words)}",
        "number": "".join(rng.choice(string.digits) for _ in range(24)), "line": rng.choice("-=_+/") * rng.randrange(20, 90),
    }
    drawn = {
        "base64": base64.b64encode(data).decode(), "upper hex": data.hex().upper()[:40],
        "letters": "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(rng.randrange(20, 60))),
    }
    return name, drawn


def test_random_strings_are_told_from_names(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    ratios = secret_scan.train(secret_scan.labelled_samples(documents))
    rng, rows = random.Random(12), []
    for _ in range(300):
        for is_random, kinds in enumerate(made_up(rng)):
            rows += [(kind, bool(is_random), f"see {value} there") for kind, value in kinds.items()]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "kind string, is_random boolean, text string"), ratios).collect()
    for kind, is_random in {(r.kind, r.is_random) for r in found}:
        marked = [any(s.kind == "random" for s in r.secrets) for r in found if r.kind == kind]
        share = sum(marked) / len(marked)
        assert share >= 0.95 if is_random else share <= (0 if kind == "line" else 0.01), (kind, share)
