from reelmood.llm.cli import main

main()
