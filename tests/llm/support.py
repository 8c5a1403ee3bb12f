"""Synthetic corpus generators and shared helpers for the LLM operator tests."""

import random
from contextlib import contextmanager

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def make_documents(spark, rows):
    """Build a documents DataFrame from (id, text) tuples, or from texts with IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows)


def words(seed, count, vocab_size=5000):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_prose(seed, word_count):
    """Generate synthetic sentences that mix nonsense words with English function words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to a in is with".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(word_count // 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


@contextmanager
def configured(spark, **settings):
    """Temporarily override Spark SQL settings. Keys omit ``spark.sql.`` and use ``_`` for dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
