import sys

from logtables.cli import main

sys.exit(main())
