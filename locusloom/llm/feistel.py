"""A seeded permutation of 0 to n - 1 as a SQL expression, so each row computes its shuffled index independently."""

ROUNDS = 8


def permute_index(index: str, size: str, seed: str) -> str:
    """Return SQL that maps ``index`` to its position in a permutation of ``size`` values, keyed by ``seed``.

    All arguments are SQL expressions. A Feistel network permutes the smallest perfect-square domain that covers
    ``size`` (Black and Rogaway 2002). Cycle walking reapplies the network to an out-of-range result until it is in
    range. A walk visits each out-of-range value at most once, so their count, under 2 * sqrt(size), is an exact
    bound on its steps and also limits how many rows need to walk.
    """
    radix = f"greatest(ceil(sqrt({size})), 1)"
    round_expr = f"_x % {radix} * {radix} + (_x div {radix} + pmod(xxhash64({seed}, _round, _x % {radix}), {radix})) % {radix}"

    def build_feistel_expr(value: str, finish: str = "_out") -> str:
        return f"aggregate(sequence(1, {ROUNDS}), bigint({value}), (_x, _round) -> {round_expr}, _out -> {finish})"

    steps_expr = f"sequence(1, {radix} * {radix} - ({size}))"
    cycle_walk_expr = f"aggregate({steps_expr}, _out, (_at, _step) -> if(_at < {size}, _at, {build_feistel_expr('_at')}))"
    return build_feistel_expr(index, f"if(_out < {size}, _out, {cycle_walk_expr})")
