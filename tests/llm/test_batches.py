import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts

no_deadline = settings(deadline=None)
TEXTS = st.lists(st.text("aZ é😀\n\t,;", max_size=12), max_size=6)


@no_deadline
@given(TEXTS)
def test_tokenization_matches_bytes_split(texts):
    tokens = TokenizedTexts.of(text.encode() for text in texts)
    values = tokens.values().to_pylist()
    bounds = tokens.bounds
    assert [values[start:end] for start, end in zip(bounds, bounds[1:])] == [
        text.encode().split() for text in texts
    ]


@no_deadline
@given(TEXTS)
def test_punctuation_is_tokenized_separately_with_code_point_offsets(texts):
    letter_mask = batches.build_byte_mask(rb"[a-zA-Z\x80-\xFF]")
    punctuation_mask = batches.build_byte_mask(rb"[,;]")
    tokens = TokenizedTexts.of(
        (text.encode() for text in texts), letter_mask, punctuation_mask
    )
    spans = zip(
        batches.owners(tokens.bounds),
        tokens.code_points(tokens.starts),
        tokens.code_points(tokens.ends),
    )
    expected = [
        token
        for text in texts
        for token in text.replace(",", " , ").replace(";", " ; ").split()
    ]
    assert [texts[row][start:end] for row, start, end in spans] == expected


@no_deadline
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))), st.booleans())
def test_pack_round_trips_with_and_without_compression(short_segments, ascending):
    long_segments = [segment * 500 for segment in short_segments]
    packed = []
    for segments in (short_segments, long_segments, short_segments):
        bounds = batches.offsets(list(map(len, segments)))
        packed.append(
            batches.pack(np.array(sum(segments, []), np.int64), bounds, ascending)
        )
    values, bounds = batches.unpack_with_bounds(pa.chunked_array(packed))
    assert [
        values[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == short_segments + long_segments + short_segments


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_cover_each_position_once(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = batches.merge_intervals(starts, starts + lengths)
    assert batches.concat_ranges(
        merged_starts, merged_ends - merged_starts
    ).tolist() == sorted(set(batches.concat_ranges(starts, lengths)))


def test_chunking_does_not_split_rows():
    texts = ["x" * 500, None, "", "y" * 90, "z" * 90, "w"]
    chunks = list(batches.chunks([pa.record_batch({"text": texts})], most_bytes=200))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
