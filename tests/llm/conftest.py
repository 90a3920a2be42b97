import re

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts at the edges, made up for the tests: null, empty, blank, one word, repeats, long, unusual white space."""
    return [None, "", "   \n\t ", "word", "a b c " * 400, "same line\n" * 30, "x" * 50_000, "é ñ ß \x1c z", "Idiot! <b>&amp;</b> $$$"]


def split_words(text) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def words_of():
    return split_words
