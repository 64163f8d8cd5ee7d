"""``python -m marketlens JOB DATA_DIR``: see :mod:`marketlens.cli`."""

from marketlens.cli import main

raise SystemExit(main())
