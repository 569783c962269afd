"""Fits side by side, trees cut from a deeper one, gaps in features, tuning and the models of the training matrix."""

import os
import random

import pytest
from delaycast.operators.pruning import GrownTree


def test_small_nodes_are_never_split():
    #        0 (100 rows)
    #    1 (60)      4 (40)
    #  2 (35) 3 (25)   5 (39) 6 (1)
    tree = GrownTree([-1, 0, 1, 1, 0, 4, 4], [0, 1, 2, 2, 1, 2, 2], [100, 60, 35, 25, 40, 39, 1], [0, 1, 0, 1, 0, 0, 1], [2, 3, 5, 6])
    assert tree.cut(9, 1) == [0, 1, 0, 1] and tree.cut(9, 41) == [0, 1, 0, 0] and tree.cut(9, 61) == [1, 1, 0, 0]
    assert tree.cut(9, 60) == [0, 1, 0, 0]
    assert tree.cut(0, 1) == tree.cut(9, 101) == [0, 0, 0, 0] and tree.cut(1, 1) == [1, 1, 0, 0]
