from meterloom.cli import main

main()
