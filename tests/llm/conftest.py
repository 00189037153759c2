import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, ids int, words int, key string, bits int"


@pytest.fixture(scope="session")
def documents() -> list[tuple[int, str | None]]:
    """Made-up texts: prose, shared lines, copies, near copies, null, empty, white space, other scripts, one long text."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in ("ka", "Mo", "ré", "tu", "zen") for b in ("l", "ndr", "ß", "x") for c in ("a", "ito", "é")]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = "This line stands in many documents."
    base = prose(400)
    texts = [None, "", " ", "\n\n", "a", "it's  we'll\t\tgo\r\n 12³ ½", "日本語のテキスト、です。 🙂🙂 é", "<|endoftext|> and <|im_end|>", "\U00011de0ᲊ new letters"]
    texts += [f"{prose(20)}\n  {shared.upper()}\t\n{prose(5)}\n{shared}" for _ in range(20)]
    texts += [base] * 5 + [f"{base} {word}" for word in vocabulary[:10]]
    texts += [prose(n) for n in (1, 2, 3, 50, 100)] + [prose(60_000)]
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, documents, scratch):
    """The texts as a stored table with columns that share names with the operators' own."""
    path = f"{scratch}/llm-documents"
    rows = [(i, text, None, "s", None, "x", 1, 2, "k", 3) for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
