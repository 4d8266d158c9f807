"""Entry point for ``python -m docketline`` and ``spark-submit``."""

from docketline.cli import main

if __name__ == "__main__":
    main()
