import pyarrow as pa
import pyarrow.compute as pc

from feira.llm import batches
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of


def test_slices_preserve_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["", "abc", "x" * 50, "", "defg", "hijkl", "m"]
    slices = [
        text_slice.to_pylist() for (text_slice,) in batches.iter_slices(pa.array(texts))
    ]
    assert len(slices) > 2
    assert sum(slices, []) == texts


def test_splits_words_on_ascii_whitespace():
    texts = EDGE_CASE_TEXTS[1:]
    words = batches.split_words(pa.array(EDGE_CASE_TEXTS)[1:])
    assert batches.to_list_array(
        words.bounds, words.vocabulary.take(words.ids)
    ).to_pylist() == list(map(words_of, texts))


def test_memoized_function_computes_each_key_once_until_cache_is_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 100)
    computed_keys = []

    def to_upper(keys):
        computed_keys.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    memoized = batches.MemoizedFunction(to_upper)
    long_key = "x" * 100
    for keys in (["a", "b"], ["c", "a"], [long_key, "b"], ["c", long_key]):
        assert memoized(pa.array(keys)).to_pylist() == [key.upper() for key in keys]
    assert computed_keys == ["a", "b", "c", long_key, long_key]
