"""Working columns that can't clash with the columns of a caller's table."""

from pyspark.sql import DataFrame


def spare(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores in front until no column is called so in any case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
