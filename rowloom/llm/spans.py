"""SQL expression builders for text offsets that scale to rows with many spans.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

_BLOCK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array_col: str, merge_template: str = "{} + {}") -> str:
    """Build a prefix scan (cumulative sum by default) over an array column or variable.

    The result starts with zero. Appending to an array copies it, so results are appended in blocks.
    """
    next_total = merge_template.format("element_at(block_totals, -1)", "number")
    block_scan = f"""aggregate(slice({array_col}, block_start, {_BLOCK_SIZE}), array(element_at(totals, -1)),
        (block_totals, number) -> concat(block_totals, array({next_total})))"""
    return f"""aggregate(sequence(1, size({array_col}) + 1, {_BLOCK_SIZE}), array(0L),
        (totals, block_start) -> concat(totals, slice({block_scan}, 2, {_BLOCK_SIZE})))"""


def extract_span_texts(text: str, spans: str) -> str:
    """Build an expression that extracts the substring for each span.

    Slicing UTF-8 requires a scan from the start, so this slices a fixed-width UTF-32 copy instead.
    A byte order mark is prepended so that decoding does not strip one that is part of the text.
    """
    span_bytes = (
        "substring(wide, int(4 * cut.start + 1), int(4 * (cut.end - cut.start)))"
    )
    substrings = f"transform({spans}, cut -> decode(concat(X'0000FEFF', {span_bytes}), 'UTF-32'))"
    return let("wide", f"encode({text}, 'UTF-32')", substrings)
