"""Synthetic text generators and edge-case rows that every operator must handle."""

from random import Random

DOCS_SCHEMA = (
    "doc_id: bigint, text: string, lang: string, source: string, n_chars: bigint"
)
LABELS_SCHEMA = "doc_id: bigint, quality: int"
BENCHMARK_SCHEMA = "item_id: bigint, text: string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ti mu ra no shi ke yo wa zu".split(),
    "or": "or um el ast ing bre thu ven old ich".split(),
    "да": "да ни ско ве ру жи ло пя мо чу".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_key label score kept words start hit size pattern spans counts found buckets row draw lot target
    background pair document context item_ids copies taken sources anomaly threshold host wrapper block place""".split()


def prose(seed, words: int = 80, lang: str = "or") -> str:
    """Generate sentences and lines of random words in which short words recur."""
    rng, text = Random(seed), ""
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 4])))
        starts_sentence = not text or text[-2] == "."
        text += (word.title() if starts_sentence else word) + rng.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 2, 1]
        )[0]
    return text.strip()


def junk(seed, words: int = 80) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    variants = (
        " ".join(f"{word}$$$" for word in tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
    )
    return variants[seed % 3]


LONG_TEXT_WORD_COUNT = 120_000
LONG_TEXT = prose("long", LONG_TEXT_WORD_COUNT)
EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "or", "a", 0),
    (9003, " \n\t\x0b", "or", "a", 4),
    (None, prose("no id"), "or", "a", None),
    (9004, prose("twice"), "or", "b", 1),
    (9004, prose("twice"), "or", "b", 1),
    (9005, LONG_TEXT, "or", "b", len(LONG_TEXT)),
    (9006, "12 + 34 = \0 🔥", "or", None, -1),
]


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    id_as_string = df[df.columns[0]].cast("string")
    return df.withColumns(
        {name: id_as_string for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


# Fragments that tokenizers treat specially, plus assorted whitespace to mix them with.
ADVERSARIAL_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　\0",
    *"      ",
    *"the Word ΟΔΟΣ İ ß é ́ ̸ < 's 'LL 12 ³ ... « — 가 가 漢字 🔥 \U0001e4d0 �".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <s> <unk> <0x41> </w>".split(),
]


def make_adversarial_rows(count: int) -> list[tuple]:
    """Build document rows by concatenating random adversarial fragments."""
    rng = Random(count)
    texts = (
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(1, 40)))
        for _ in range(count)
    )
    return [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
