"""Small hand-made document tables; all texts are made up for the tests."""

import hashlib
import random
import re

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, start=0, partitions=3):
    """A documents table of the given texts, spread over a few partitions."""
    rows = [(start + i, t, None, sources[i] if sources else "a", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(partitions)


def words(text, lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, count, vocabulary=400):
    """Reproducible made-up text of ``count`` words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))
