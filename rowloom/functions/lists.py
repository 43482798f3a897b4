"""SQL expressions for arrays of child records, and the chunking policy for large arrays."""

from dataclasses import dataclass

# Number of children per array before the parent is split across multiple rows.
NESTING_LIMIT = 1000


@dataclass(frozen=True)
class Chunking:
    """Policy for splitting arrays into chunks of ``limit`` elements. Only the last may be smaller.

    By default, chunk 0 holds one extra element for compatibility with existing nested tables.
    ``strict`` enforces the limit on chunk 0 too. Chunk numbers and positions are zero-based.
    """

    limit: int = NESTING_LIMIT
    strict: bool = False

    def __post_init__(self):
        if self.limit < 1:
            raise ValueError("a chunk must hold at least one element")

    @property
    def _extra(self) -> int:
        return 0 if self.strict else 1

    def chunk_of(self, position: str) -> str:
        """Return the number of the chunk containing ``position``."""
        return f"(greatest({position} - {self._extra}, 0) DIV {self.limit})"

    def start_of(self, chunk_no: str) -> str:
        """Return the position of a chunk's first element."""
        return f"({chunk_no} * {self.limit} + if({chunk_no} = 0, 0, {self._extra}))"

    def slice_of(self, array_expr: str, chunk_no: str) -> str:
        """Return the array slice for a chunk, or null if the slice is empty."""
        start = self.start_of(chunk_no)
        length = f"{self.limit} + if({chunk_no} = 0, {self._extra}, 0)"
        slice_expr = f"slice({array_expr}, int({start}) + 1, {length})"
        return f"if(size({array_expr}) > {start}, {slice_expr}, NULL)"


def null_if_empty(array_expr: str) -> str:
    """Replace an empty array with null."""
    return f"if(size({array_expr}) > 0, {array_expr}, NULL)"


def length_or_null(array_expr: str) -> str:
    """Return the array length, or null for a null array."""
    return f"bigint(array_size({array_expr}))"


def length_or_zero(array_expr: str) -> str:
    """Return the array length, or 0 for a null array."""
    return f"coalesce({length_or_null(array_expr)}, 0)"


def join_as_string(array_expr: str) -> str:
    """Join scalars with commas, rendering null elements as ``null``. A null array returns null."""
    return f"array_join(CAST({array_expr} AS ARRAY<STRING>), ',', 'null')"


def total(array_expr: str) -> str:
    """Sum the non-null integers in an array, returning null if there are none."""
    return (
        f"aggregate({array_expr}, bigint(NULL), (run, v) -> coalesce(run + v, run, v))"
    )


def collect_in_order(value: str, position: str, condition: str = "true") -> str:
    """Aggregate values from rows matching ``condition`` into an array sorted by ``position``."""
    entry = f"named_struct('position', {position}, 'value', {value})"
    return null_if_empty(
        f"sort_array(collect_list(if({condition}, {entry}, NULL))).value"
    )
