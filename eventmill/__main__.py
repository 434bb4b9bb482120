"""Entry point for ``python -m eventmill``, also usable as the ``spark-submit`` application file."""

import sys

from eventmill.cli import main

sys.exit(main())
