"""Independent DuckDB SQL reference implementations of the plans with exact results.

The tests compare plan output against these queries. Each file is named after its plan, reads the
dataset's tables by name, and may use the common table expressions (CTEs) in ``_shared.sql``.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Combine the shared CTEs and the query into a single statement."""
    return f"{(SQL_DIR / '_shared.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Load each query file in ``folder`` as a complete statement, keyed by file stem."""
    files = sorted(folder.glob("[a-z]*.sql"))
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8")) for file in files
    }
