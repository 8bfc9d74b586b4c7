"""Synthetic test documents: generated text and edge-case rows."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ri to mu sen ha no ki".split(),
    "bb": "ber und sch ei lich ü gen te".split(),
}


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language where about a third of the words are short and frequent."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_low_quality_text(
    rng: random.Random, num_words: int, defect_type: int
) -> str:
    """Generate text with one of four quality defects, selected by ``defect_type``."""
    words = generate_prose(rng, num_words).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:2] * (num_words // 2)),
    ][defect_type % 4]


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long text, duplicate rows and duplicate IDs."""
    rng = random.Random(0)
    duplicate_row = (-3, generate_prose(rng, 70), "aa", "web")
    return [
        (-9, None, "aa", "web"),
        (-8, "", None, "web"),
        (-7, " \n\t\r\n", "bb", None),
        (-6, "\n".join(generate_prose(rng, 600) for _ in range(50)), "aa", "books"),
        (-5, "z" * 100_000, "bb", "books"),
        (-4, "12 ?! \N{PILE OF POO}\x00 \xa0", None, None),
        duplicate_row,
        duplicate_row,
        (-2, generate_prose(rng, 60), "aa", "web"),
        (-2, generate_prose(rng, 60, "bb"), "bb", "web"),
        (None, generate_prose(rng, 60), "aa", "web"),
        (None, None, None, None),
    ]


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
