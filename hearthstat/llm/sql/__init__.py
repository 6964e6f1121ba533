"""Reference implementations of the exact reports in plain DuckDB SQL, used as test oracles.

They assume unique ids, use no hashing, and favour obvious correctness over scalability.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent
