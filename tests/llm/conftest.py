import os

import pytest

from candlewick.llm.queries import piece_vocabulary

# Texts made up for the tests: odd white space, rare scripts, control strings, long runs, repeats.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two three four", "Zwei  Wörter\tund\r\nmehr", "▁ literal ▁▁ mark", "漢字 🙂 é\u0301",
    "x" * 3000, "word " * 2000, "a b c d e f\na b c d e f\na b c d e f", "<|im_end|> <\\|im_start|>", "line one\n\n\nline two\n",
]


@pytest.fixture(scope="session")
def vocabulary():
    return piece_vocabulary(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def odd_docs(spark):
    """Odd texts under ids that are null, negative or repeated, one row twice, and extra columns."""
    rows = [(None if i == 3 else i // 2 - 1, t, "en", None if i % 3 else "s", i, 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long, size int")
