from levybook.cli import main

main()
