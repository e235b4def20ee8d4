import sys

from freightmart.cli import main

sys.exit(main())
