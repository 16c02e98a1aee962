import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.words import hash_terms, split_terms, split_words

TEXT_FRAGMENTS = [*"aAé7É ,\n\0—\xa0İ日😀\u0301", "abcdefgh", "ijklmnop"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_hashes_match_iff_terms_are_equal(texts):
    texts = pa.array(texts, pa.string())
    (hashes, offsets), terms = hash_terms(texts), split_terms(split_words(texts))
    assert offsets.tolist() == terms.offsets.tolist()
    assert (
        len(set(zip(hashes, terms.codes, strict=True)))
        == len(set(hashes))
        == len(set(terms.codes))
    )
