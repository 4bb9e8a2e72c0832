"""Select the rows of a large table that a batch may affect, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dimweave.plans.sizing import fits_one_task

# Maximum number of 64-bit words in the bitmap, which caps its broadcast size at about 16 MiB.
_WORDS = 1 << 20


def split_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose ``keys`` may occur in ``batch`` and rows that cannot match.

    Broadcasts a bitmap of the batch's hashed keys (a single-hash Bloom filter), whose size is
    bounded regardless of key count or length. A fuller bitmap only adds false positives to the
    first result. A small table is returned unsplit as the first result.
    """
    if fits_one_task(table):
        return table, table.filter("false")
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_WORDS})"
    bit_index = f"int(shiftrightunsigned({key_hash}, 58))"
    bitmap = batch.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    is_bit_set = expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return tuple(
        table.join(broadcast(bitmap), is_bit_set, how) for how in ("semi", "anti")
    )
