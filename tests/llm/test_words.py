import numpy as np
import pyarrow as pa

from riskflow.llm.token_ids import encoder, vocabulary
from riskflow.llm.words import split_words


def regular_words():
    """Two different words of 1,024 letters whose parts mirror each other (Thue-Morse)."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_equal_words_alone_share_a_fingerprint():
    words = [*regular_words(), "a", "A", "b", "ab", "ba", "é", "x" * 64, "x" * 65, "x" * 63 + "y", "y" * 300_000, "y" * 300_001, "y" * 299_999 + "z"]
    rng = np.random.default_rng(0)
    order = rng.integers(len(words), size=60).tolist() + list(range(len(words)))
    for fold in (False, True):
        found = split_words(pa.array([" ".join(words[i] for i in order), None, words[0]]), fold)
        first = {}
        for i, value in zip(order, found.hashes.tolist()):
            key = words[i].lower() if fold else words[i]
            assert first.setdefault(key, value) == value
        assert len(set(first.values())) == len(first) and found.hashes[-1] == first[words[0]]


def test_regular_words_keep_their_own_token_ids():
    encode = encoder(vocabulary())
    texts = [*regular_words(), "q" * 70_000, " ".join(regular_words())]
    want = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encode.encode(pa.array(texts))] == want
