import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cytoweave.llm.varints import from_gaps, from_varints, to_gaps, to_varints


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=6), max_size=6))
@example([])
@example([[], [2**63 - 1], [2**63 - 1, 0], [], [127, 128, 2**56 - 1, 2**56]])
def test_varint_and_delta_encodings_round_trip(rows):
    lengths = np.array([len(row) for row in rows], np.int64)
    for encode, decode, prepare_row in (
        (to_varints, from_varints, list),
        (to_gaps, from_gaps, sorted),
    ):
        values = np.array(
            [value for row in rows for value in prepare_row(row)], np.int64
        )
        np.testing.assert_equal(
            decode(encode(values, lengths).to_pylist()), (values, lengths)
        )


def test_delta_encoding_uses_one_byte_for_small_deltas_and_resets_per_row():
    assert to_gaps(np.array([300, 301, 303, 5]), np.array([3, 1])).to_pylist() == [
        b"\xac\x02\x01\x02",
        b"\x05",
    ]
