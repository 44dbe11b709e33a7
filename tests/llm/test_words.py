import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm.words import WHITE_SPACE, Words, slice_batches

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB\x00é \n", max_size=40) | st.text("ab", max_size=40)
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_splits_on_whitespace_and_hashes_all_token_bytes(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words(pa.array(texts, pa.string()), WHITE_SPACE)
    tokens = words.spelling(np.arange(len(words))).to_pylist()

    assert words.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert tokens == [token for doc_tokens in expected for token in doc_tokens]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(tokens))
        == len(set(zip(hashes, tokens, strict=True)))
    )


def test_slice_batches_preserves_row_content_and_order():
    texts = ["x" * 3_000_000, None, "", "y" * 1_500_000, "z" * 1_500_000, "end"]
    batch = pa.record_batch({"text": texts})
    slices = list(slice_batches([batch, batch.slice(0, 0)]))
    assert len(slices) > 1
    assert [
        text for batch_slice in slices for text in batch_slice["text"].to_pylist()
    ] == texts
