"""SQL expression builders for array operations that scale near-linearly with array length."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an inclusive prefix scan of ``values``. ``combine`` has a ``{}`` placeholder for each operand.

    The stride doubles on each pass. Appending one element at a time would copy the array on every step.
    """
    previous = "so_far[at - shiftleft(1, pass)]"
    scan_step = f"transform(so_far, (own, at) -> if(at < shiftleft(1, pass), own, {combine.format('own', previous)}))"
    passes = "sequence(0, length(bin(size(scanned))) - 1)"
    return let(
        "scanned",
        values,
        f"aggregate({passes}, scanned, (so_far, pass) -> {scan_step})",
    )


def regex_literal(pattern: str) -> str:
    """Quote a regular expression as a raw SQL string literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"
