"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each integer takes one to four little-endian data bytes. A control byte holds the lengths of four integers, two bits
each, so decoding needs no per-value branch. See Lemire, Kurz and Rupp, "Stream VByte" (2018).
"""

import numpy as np

GROUP_SIZE = 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the control bytes and the data bytes. The last group is zero-padded."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % GROUP_SIZE))
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).take(_stored_byte_positions(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the output of `encode`."""
    decoded_bytes = np.zeros(len(control) * GROUP_SIZE * 4, np.uint8)
    decoded_bytes[_stored_byte_positions(control)] = data
    return decoded_bytes.view("<u4")[:count]


def _stored_byte_positions(control: np.ndarray) -> np.ndarray:
    """Return the offset of each data byte in the decoded buffer of 32-bit integers."""
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def _build_stored_byte_masks() -> np.ndarray:
    """Build a lookup table from each control byte to a mask of which of its group's 16 bytes are stored."""
    length_codes = np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3
    return (np.arange(4) <= length_codes[:, :, None]).reshape(256, GROUP_SIZE * 4)


_STORED_BYTE_MASKS = _build_stored_byte_masks()
