"""Row-level column expressions. All use built-in Spark functions and require no shuffle."""
