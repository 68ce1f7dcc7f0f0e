"""Avro binary encoding of ints and strings using built-in expressions, so rows never leave the JVM.

An int is a zig-zag varint: seven bits per byte, least significant first, with the continuation bit
set on every byte but the last. A string is its byte length encoded as an int, then its UTF-8 bytes.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_INT_BYTES = 5
_ALL_BYTES = bytes(range(256))
_CONTINUATION_BIT = 128
_CONTINUATION_PADDING = bytes([_CONTINUATION_BIT] * _MAX_INT_BYTES)


def encode_int(number: Column) -> Column:
    """Encode a 32-bit integer as a minimal-length zig-zag varint."""
    number = number.cast("long")
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))

    def append_byte(encoded: Column, shift: Column) -> Column:
        remaining_bits = F.call_function("shiftright", zigzag, shift)
        return F.when(
            remaining_bits > 0, F.concat(encoded, _encode_low_bits(remaining_bits))
        ).otherwise(encoded)

    # Fast path: nearly all varints fit in one byte. Longer ones use a loop to keep the generated code small.
    shifts = F.lit([7 * index for index in range(1, _MAX_INT_BYTES)])
    return F.when(zigzag < _CONTINUATION_BIT, _byte(zigzag)).otherwise(
        F.aggregate(shifts, _encode_low_bits(zigzag), append_byte)
    )


def encode_string(text: Column) -> Column:
    """Encode a string as length-prefixed UTF-8 bytes."""
    return F.concat(encode_int(F.octet_length(text)), text.cast("binary"))


def peek_varint(data: Column, position: Column) -> Column:
    """Read the varint at the 1-based ``position`` into the leading bytes of a five-byte big-endian integer.

    Missing bytes are padded with the continuation bit set, so a truncated varint stays unterminated.
    """
    padded_bytes = F.rpad(
        F.substring(data, position, _MAX_INT_BYTES),
        _MAX_INT_BYTES,
        F.lit(_CONTINUATION_PADDING),
    )
    first_byte = F.substring(data, position, 1)
    # A byte below 128 is a complete varint and also an ASCII character, which is much cheaper to convert.
    single_byte_varint = F.shiftleft(
        F.ascii(first_byte.cast("string")).cast("long"), _bit_offset(0)
    )
    return F.when(first_byte.between(b"\x00", b"\x7f"), single_byte_varint).otherwise(
        F.conv(F.hex(padded_bytes), 16, 10).cast("long")
    )


def int_width(peeked: Column) -> Column:
    """Return the varint's length in bytes, or null if it does not terminate within the peeked bytes."""
    terminator_flags = [
        peeked.bitwiseAND(_CONTINUATION_BIT << _bit_offset(index)) == 0
        for index in range(_MAX_INT_BYTES)
    ]
    return F.coalesce(
        *[
            F.when(is_terminator, width)
            for width, is_terminator in enumerate(terminator_flags, start=1)
        ]
    )


def int_value(peeked: Column, width: Column) -> Column:
    """Decode the integer in the first ``width`` peeked bytes; return null if it is missing or overflows 32 bits."""
    bit_groups = [
        F.shiftleft(
            F.shiftright(peeked, _bit_offset(index)).bitwiseAND(_CONTINUATION_BIT - 1),
            7 * index,
        )
        for index in range(_MAX_INT_BYTES)
    ]
    unused_bits = F.call_function("shiftleft", F.lit(-1).cast("long"), width * 7)
    magnitude = F.shiftright(
        reduce(add, bit_groups).bitwiseAND(F.bitwise_not(unused_bits)), 1
    )
    return magnitude.bitwiseXOR(-bit_groups[0].bitwiseAND(1)).try_cast("int")


def _bit_offset(index: int) -> int:
    return 8 * (_MAX_INT_BYTES - 1 - index)


def _encode_low_bits(remaining_bits: Column) -> Column:
    return _byte(F.least(remaining_bits, remaining_bits % 128 + _CONTINUATION_BIT))


def _byte(value: Column) -> Column:
    return F.substring(F.lit(_ALL_BYTES), value.cast("int") + 1, 1)
