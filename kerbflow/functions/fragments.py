"""Node assignment and checksum expressions for horizontal fragmentation (sharding)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

LOCAL_NODE = "A"
REMOTE_NODE = "B"
NODES = (LOCAL_NODE, REMOTE_NODE)
CHECKSUM_MODULUS = 97


def assign_node(key: str = "collection_id") -> Column:
    """Assign even ids to the local node and odd ids to the remote node. Null ids yield null."""
    is_even = col(key) % 2 == 0
    return when(is_even, LOCAL_NODE).when(~is_even, REMOTE_NODE)


def checksum_term(key: str = "collection_id") -> Column:
    """Return a row's contribution to the fragment checksum: the signed remainder of its id."""
    return col(key) % CHECKSUM_MODULUS
