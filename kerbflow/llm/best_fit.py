"""Best-fit decreasing bin packing over a size histogram, with open bins in an AVL tree."""

from collections.abc import Iterable, Iterator


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int]]:
    """Pack ``(size, count)`` items and yield ``(bin, count)`` assignments, largest items first.

    Each item goes to the fullest bin that fits it, or to a new bin; bin ids start at 0. That bin
    remains the best fit for items of the same size until it runs out of room, so they are assigned
    in bulk. An item larger than ``capacity`` gets its own bin. Sizes must be positive.
    Once ``max_bins`` are open, an item that fits in none of them overfills the least loaded bin.
    """
    open_bins, num_bins = BinCapacityTree(), 0
    for size, count in sorted(histogram, reverse=True):
        while count:
            if best_fit := open_bins.pop_tightest(size):
                room, bin_id = best_fit
            elif num_bins == max_bins:
                room, bin_id = open_bins.pop_emptiest()
            else:
                room = capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            num_assigned = min(count, max(1, room // size))
            count -= num_assigned
            if max_bins or room > num_assigned * size:
                open_bins.add(room - num_assigned * size, bin_id)
            yield bin_id, num_assigned


class _Node:
    __slots__ = ("room", "bins", "children", "height")

    def __init__(self, room: int):
        self.room = room
        self.bins = []
        self.children = [None, None]
        self.height = 1


class BinCapacityTree:
    """An AVL tree of bins keyed by remaining capacity (``room``). Equal keys share a node."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, room: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        node = self._tightest(room)
        if node is None or node.room != room:
            node = _Node(room)
            self._root = _insert_node(self._root, node)
        node.bins.append(bin_id)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(room, bin_id)``, or return None if none fits."""
        node = self._tightest(size)
        if node is None:
            return None
        best_fit = node.room, node.bins.pop()
        if not node.bins:
            self._root = _remove_node(self._root, node.room)
        return best_fit

    def pop_emptiest(self) -> tuple[int, int]:
        """Pop a bin with the most remaining capacity. The tree must not be empty."""
        node = self._root
        while node.children[1]:
            node = node.children[1]
        return self.pop_tightest(node.room)

    def _tightest(self, size: int) -> _Node | None:
        node, best_fit = self._root, None
        while node:
            if node.room >= size:
                best_fit = node
            node = node.children[node.room < size]
        return best_fit


def _insert_node(node: _Node | None, new_node: _Node) -> _Node:
    if node is None:
        return new_node
    side = new_node.room > node.room
    node.children[side] = _insert_node(node.children[side], new_node)
    return _rebalance(node)


def _remove_node(node: _Node, room: int) -> _Node | None:
    if room == node.room:
        left, successor = node.children
        if not (left and successor):
            return left or successor
        while successor.children[0]:
            successor = successor.children[0]
        room, node.room, node.bins = successor.room, successor.room, successor.bins
    side = room >= node.room
    node.children[side] = _remove_node(node.children[side], room)
    return _rebalance(node)


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) < 2:
        node.height = 1 + max(left_height, right_height)
        return node
    side = right_height > left_height
    taller_child = node.children[side]
    if _height(taller_child.children[not side]) > _height(taller_child.children[side]):
        node.children[side] = _rotate(taller_child, not side)
    return _rotate(node, side)


def _rotate(node: _Node, side: bool) -> _Node:
    """Rotate the subtree so the child on ``side`` becomes its root, and return that child."""
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child


def _height(node: _Node | None) -> int:
    return node.height if node else 0
