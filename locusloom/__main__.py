from locusloom.cli import main

main()
