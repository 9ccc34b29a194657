"""Run a job from the command line; see `feedstream.cli`."""

import sys

from feedstream.cli import main

sys.exit(main())
