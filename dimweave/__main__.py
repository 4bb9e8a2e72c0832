import sys

from dimweave.cli import main

sys.exit(main())
